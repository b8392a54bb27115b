import math
import random
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from gradeloom.llm import pseudo_likelihood
from gradeloom.llm.pseudo_likelihood import (
    Examples,
    MaskedModel,
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from gradeloom.llm.queries import read_documents
from gradeloom.llm.texts import Texts
from gradeloom.llm.vocabulary import Vocabulary, count_words
from gradeloom.llm.window_network import Batch, NetworkShape, ForwardPass, Spellings
from tests.llm.corpora import (
    collect_in_input_order,
    mixed_corpus,
    edge_case_texts,
    random_text,
    table,
    split_words,
)

NETWORK_SHAPE = NetworkShape(
    radius=2, embedding=8, hidden=15, frequent=10, clusters=4, cluster_size=6
)


def generate_phrases(rng, count, truthful=True):
    """Generate synthetic phrases where a noun is predictable only from its verb, and vice versa."""
    pairs = [
        (n, n if truthful else rng.randrange(8)) for n in rng.choices(range(8), k=count)
    ]
    return " ".join(f"the noun{noun} verb{verb} ." for noun, verb in pairs)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = table(
        spark, enumerate([None, "", *(generate_phrases(rng, 25) for _ in range(300))])
    )
    return train_masked_model(
        docs, NETWORK_SHAPE, TrainingConfig(rounds=2, batch_size=32)
    )


def random_weights():
    return np.random.default_rng(0).normal(0, 0.5, len(NETWORK_SHAPE.layers()[0]))


def predict(weights, windows, targets, spellings=None):
    """Run a forward pass with a separate context per target. Words default to one token each."""
    bounds = np.arange(NETWORK_SHAPE.n_tokens + 1)
    spellings = spellings or Spellings.of(NETWORK_SHAPE, bounds[:-1], bounds)
    masked_words = np.searchsorted(spellings.bounds, targets, "right") - 1
    sequences = np.insert(windows, NETWORK_SHAPE.radius, masked_words, axis=1)
    centres = np.arange(NETWORK_SHAPE.radius, sequences.size, sequences.shape[1])
    return ForwardPass(
        NETWORK_SHAPE, weights, Batch(spellings, sequences.ravel(), centres, targets)
    )


def random_text_batch(rng, shape, n_words):
    """Build a batch targeting every token of a random text with one to five tokens per word."""
    bounds = np.cumsum([0, *rng.integers(1, 6, size=30)])
    spellings = Spellings.of(
        shape, rng.integers(shape.n_tokens, size=bounds[-1]), bounds
    )
    words = np.pad(rng.integers(30, size=n_words), shape.radius, constant_values=30)
    targets, word_indices = spellings.positions(words[shape.radius : -shape.radius])
    return Batch(spellings, words, word_indices + shape.radius, targets)


@pytest.mark.parametrize(
    "shape", [NETWORK_SHAPE, NetworkShape(1, 5, 4, 3, 2, 7), NetworkShape(radius=3)]
)
def test_gradient_is_correct_across_blocks_of_overlapping_windows(shape):
    rng = np.random.default_rng(3)
    weights = rng.normal(0, 0.5, len(shape.layers()[0]))
    batch = random_text_batch(rng, shape, 1500)
    gradient = ForwardPass(shape, weights, batch).gradient()
    for layer_idx in range(4):
        step, layers = shape.layers(np.zeros_like(weights))
        layers[layer_idx][:] = rng.normal(0, 1e-6, layers[layer_idx].shape)
        plus, minus = (
            ForwardPass(shape, w, batch) for w in (weights + step, weights - step)
        )
        loss_delta = (minus.log_probabilities - plus.log_probabilities).sum() / 2
        assert gradient @ step == pytest.approx(loss_delta, rel=1e-5)


@pytest.mark.parametrize("offset", [-200, 200])
def test_extreme_logits_are_numerically_stable_in_float32(offset):
    batch = random_text_batch(np.random.default_rng(4), NETWORK_SHAPE, 400)
    shifted_weights, (_, _, head, tail) = NETWORK_SHAPE.layers(
        random_weights().astype(np.float32)
    )
    head[..., -1] += offset
    tail[..., -1] += offset
    baseline, extreme = (
        ForwardPass(NETWORK_SHAPE, w, batch)
        for w in (random_weights(), shifted_weights)
    )
    assert extreme.log_probabilities == pytest.approx(
        baseline.log_probabilities, abs=1e-3
    )
    assert extreme.gradient() == pytest.approx(baseline.gradient(), abs=1e-2)


def test_training_batches_cover_each_token_once_with_full_context(model):
    texts = [
        *edge_case_texts(),
        generate_phrases(random.Random(8), 40),
        "x" * 300,
        random_text(random.Random(9), 33),
    ]
    examples = Examples(model, Texts.of(pa.array(texts, pa.string())))
    ordered = [batch for _, batch in examples.batches(10_000)]
    shuffled = examples.shuffled_batches(50, np.random.default_rng(0))
    ordered_log_probs, shuffled_log_probs = (
        np.concatenate(
            [
                ForwardPass(model.shape, model.weights, b).log_probabilities
                for b in batches
            ]
        )
        for batches in (ordered, shuffled)
    )
    assert np.sort(shuffled_log_probs) == pytest.approx(
        np.sort(ordered_log_probs), abs=1e-4
    )


def train_in_process(monkeypatch, model, texts, training):
    """Run one training task and return its deltas to the weights and squared-gradient sums."""
    monkeypatch.setattr("pyspark.TaskContext.get", lambda: Mock(partitionId=lambda: 0))
    [result] = pseudo_likelihood._train_replica(
        [pa.record_batch({"text": texts})], model, training
    )
    sums = np.frombuffer(b"".join(result["sums"].to_pylist()), np.float32).reshape(
        2, -1
    )
    return sums[:, 1:] / sums[:, :1]


def test_training_skips_weights_of_unused_tokens(model, monkeypatch):
    texts = [
        generate_phrases(random.Random(10), 50),
        random_text(random.Random(11), 100),
    ]
    update_counts = []
    for n_tokens in (model.shape.n_tokens, 20 * model.shape.n_tokens):
        shape = model.shape.with_room_for(n_tokens)
        weights, (_, _, head, _) = shape.layers()
        resized_model = replace(
            model, shape=shape, weights=weights, squares=weights + 1
        )
        with monkeypatch.context() as patch:
            descend_spy = Mock(wraps=pseudo_likelihood._descend)
            patch.setattr(pseudo_likelihood, "_descend", descend_spy)
            train_in_process(patch, resized_model, texts, TrainingConfig())
        # The texts fit in one batch, in which every class of the softmax head gets a gradient.
        n_gradients = sum(
            gradients.size for (*_, gradients, _), _ in descend_spy.call_args_list
        )
        update_counts.append(n_gradients - head.size)
    assert 0 < update_counts[0] == update_counts[1]


@pytest.mark.parametrize("batch_size", [1, 64, 2000])
def test_training_matches_reference_adagrad(model, monkeypatch, batch_size):
    rng = random.Random(12)
    training = TrainingConfig(batch_size=batch_size)
    texts = [
        generate_phrases(rng, batch_size // 4 + 2),
        "",
        random_text(rng, batch_size // 2 + 3),
    ]
    weights = model.weights
    grad_sq_sums = model.squares
    examples = Examples(model, Texts.of(pa.array(texts)))
    for batch in examples.shuffled_batches(
        batch_size, np.random.default_rng(training.seed)
    ):
        gradient = ForwardPass(model.shape, weights, batch).gradient()
        grad_sq_sums = grad_sq_sums + gradient**2
        weights = weights - gradient / np.sqrt(grad_sq_sums) * training.learning_rate
    deltas = train_in_process(monkeypatch, model, texts, training)
    assert deltas[0] == pytest.approx(weights - model.weights, rel=1e-5)
    assert deltas[1] == pytest.approx(grad_sq_sums - model.squares, rel=1e-5)


def test_token_probabilities_sum_to_one():
    targets = np.arange(NETWORK_SHAPE.n_tokens)[::-1]
    windows = np.tile([3, NETWORK_SHAPE.n_tokens, 20, 0], (len(targets), 1))
    prediction = predict(random_weights(), windows, targets)
    assert np.exp(prediction.log_probabilities).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = random_weights()
    batch = rng.integers(NETWORK_SHAPE.n_tokens + 1, size=(40, 4)), rng.integers(
        NETWORK_SHAPE.n_tokens, size=40
    )

    def loss(w):
        return -predict(w, *batch).log_probabilities.sum()

    steps = 1e-5 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-5 for step in steps
    ]
    assert predict(weights, *batch).gradient() == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_gradient_matches_finite_differences_for_multi_token_words():
    rng = np.random.default_rng(2)
    weights = random_weights()
    bounds = np.cumsum([0, 1, 4, 2, 1, 3, 5])
    spellings = Spellings.of(
        NETWORK_SHAPE, rng.integers(NETWORK_SHAPE.n_tokens, size=bounds[-1]), bounds
    )
    targets, word_indices = spellings.positions(rng.integers(6, size=12))
    batch = rng.integers(7, size=(12, 4))[word_indices], targets, spellings

    def loss(w):
        return -predict(w, *batch).log_probabilities.sum()

    steps = 1e-5 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-5 for step in steps
    ]
    assert predict(weights, *batch).gradient() == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_shuffling_rare_words_lowers_score(spark):
    # Synthetic text whose filler words are so frequent that no noun or verb gets a whole-word token.
    rng = random.Random(4)
    filler = " ".join(f"common{n}" for n in range(NETWORK_SHAPE.n_tokens))
    docs = table(
        spark, enumerate(f"{filler} {generate_phrases(rng, 6)}" for _ in range(1500))
    )
    model = train_masked_model(
        docs, NETWORK_SHAPE, TrainingConfig(rounds=2, batch_size=32)
    )
    rare_keys = {
        row.key for row in count_words(docs.select("text")).filter("n < 1500").collect()
    }
    assert len(rare_keys) == 16 and rare_keys.isdisjoint(
        model.vocabulary.keys.view(np.int64)
    )

    words = generate_phrases(rng, 100).split()
    shuffled_words = list(words)
    shuffled_words[2::4] = rng.sample(words[2::4], 100)
    eval_docs = table(spark, enumerate([" ".join(words), " ".join(shuffled_words)]))
    original, shuffled = collect_in_input_order(score_documents(eval_docs, model), 2)
    n_changed = sum(word != other for word, other in zip(words, shuffled_words))
    assert original["log_likelihood"] - shuffled["log_likelihood"] > n_changed


def test_tokenization_round_trips_every_word(spark):
    docs = table(
        spark, enumerate(["the the the banana bandana cabana na\u00efve", None])
    )
    vocabulary = Vocabulary.of(count_words(docs.select("text")), n_words=1, n_pieces=12)
    pieces = [
        key.to_bytes(8, "little")[: key >> 32] for key in vocabulary.pieces.tolist()
    ]
    bytes_by_id = dict(zip(vocabulary.ids.tolist(), [*pieces, b"the "], strict=True))
    words = [
        "the",
        "banana",
        "then",
        "na\u00efve",
        "\u4e2d\u6587",
        "a\0",
        "a",
        "an" * 5000,
    ]
    tokens, bounds = vocabulary.spell(Texts.of(pa.array(words)))
    tokenized = [
        [bytes_by_id[token] for token in word]
        for word in np.split(tokens, bounds[1:-1])
    ]
    assert [b"".join(word).decode() for word in tokenized] == [
        f"{word} " for word in words
    ]
    assert len(tokenized[0]) == 1 < len(tokenized[1]) < len("banana")


@pytest.mark.parametrize("n_pieces", [0, 5, 60])
def test_tokenization_uses_greedy_longest_prefix_match(n_pieces):
    rng, alphabet = random.Random(13), b"ab\0\xff"
    multibyte_pieces = {
        bytes(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(n_pieces)
    }
    multibyte_pieces |= {
        piece[:-1] + b" " for piece in multibyte_pieces if piece.endswith(b"a")
    }
    pieces = [bytes([byte]) for byte in range(256)] + sorted(multibyte_pieces)
    keys = np.array(
        [int.from_bytes(piece, "little") | len(piece) << 32 for piece in pieces]
    )
    vocabulary = Vocabulary(keys[:0], keys, np.arange(len(keys)), np.ones(len(keys)))
    words = [bytes(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(300)]
    tokens, bounds = vocabulary.spell(Texts.of(pa.array(words)))
    for word, word_tokens in zip(words, np.split(tokens, bounds[1:-1]), strict=True):
        remaining = word + b" "
        for token in word_tokens:
            assert pieces[token] == max(filter(remaining.startswith, pieces), key=len)
            remaining = remaining.removeprefix(pieces[token])
        assert not remaining


def test_word_counts_are_exact_for_large_partition(spark):
    rows = [(n, f"own{n} " + "a longer-word " * 100_000) for n in range(14)]
    word_counts = count_words(table(spark, rows, partitions=1).select("text")).collect()
    expected = {"a": 1_400_000, "longer-word": 1_400_000} | {
        f"own{n}": 1 for n in range(14)
    }
    assert {row.word.decode(): row.n for row in word_counts} == expected


def test_word_longer_than_batch_is_not_truncated(spark, model):
    eval_docs = table(spark, enumerate("x" * length for length in (5000, 10000, 15000)))
    rows = collect_in_input_order(score_documents(eval_docs, model), 3)
    short_score, medium_score, long_score = (row["log_likelihood"] for row in rows)
    assert short_score - medium_score == pytest.approx(
        medium_score - long_score, rel=1e-4
    )
    assert short_score - medium_score > 5000


def test_held_out_text_is_scored_with_bidirectional_context(spark, model):
    rng = random.Random(1)
    texts = [
        generate_phrases(rng, 200),
        generate_phrases(rng, 200, truthful=False),
        "unheard-of wording " * 50,
    ]
    rows = collect_in_input_order(
        score_documents(table(spark, enumerate(texts)), model), 3
    )
    in_domain, mismatched, out_of_domain = (row["perplexity"] for row in rows)
    # A unidirectional model must guess among 8 options for every fourth word, which gives a
    # perplexity of 8 ** 0.25 = 1.68.
    assert in_domain < 1.3
    assert 3 * in_domain < mismatched < out_of_domain


def test_edge_case_scores_are_independent_of_batching(spark, model, configure):
    rows = mixed_corpus()
    batched = collect_in_input_order(
        score_documents(table(spark, rows), model), len(rows)
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    unbatched = collect_in_input_order(
        score_documents(table(spark, rows), model), len(rows)
    )
    for row, unbatched_row in zip(batched, unbatched):
        assert row["n_words"] == len(split_words(row["text"]))
        assert row["log_likelihood"] == pytest.approx(
            unbatched_row["log_likelihood"], rel=1e-5
        )
        if row["n_words"]:
            assert -math.inf < row["log_likelihood"] < 0
        else:
            assert (row["log_likelihood"], row["perplexity"]) == (0, None)


def reference_log_likelihood(model, words):
    """Compute the pseudo-log-likelihood by looping over words, context windows and tokens."""
    shape, (embeddings, hidden, head, tail) = (
        model.shape,
        model.shape.layers(model.weights)[1],
    )
    padding = [[shape.n_tokens]] * shape.radius
    tokenized = [
        list(model.vocabulary.spell(Texts.of(pa.array([word])))[0]) for word in words
    ]
    padded, total = padding + tokenized + padding, 0.0

    def log_softmax(logits, target):
        return logits[target] - math.log(sum(map(math.exp, logits)))

    for word_idx, word in enumerate(tokenized, shape.radius):
        window = (
            padded[word_idx - shape.radius : word_idx]
            + padded[word_idx + 1 : word_idx + 1 + shape.radius]
        )
        context = [
            sum(embeddings[t] / math.sqrt(n) for n, t in enumerate(w, 1))
            for w in window
        ]
        for token_idx, token in enumerate(word):
            prev_tokens = (word[:token_idx][::-1] + [shape.n_tokens] * shape.radius)[
                : shape.radius
            ]
            inputs = np.concatenate([*context, *embeddings[prev_tokens], [1]])
            state = np.append(np.tanh(hidden @ inputs), 1)
            cluster, cluster_offset = divmod(token - shape.frequent, shape.cluster_size)
            total += log_softmax(
                head @ state, token if cluster < 0 else shape.frequent + cluster
            )
            total += (
                0 if cluster < 0 else log_softmax(tail[cluster] @ state, cluster_offset)
            )
    return total


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(5)
    texts = [
        *edge_case_texts(),
        generate_phrases(rng, 15),
        random_text(rng, 60),
        f"{generate_phrases(rng, 2)} {random_text(rng, 3)}",
    ]
    for row in collect_in_input_order(
        score_documents(table(spark, enumerate(texts)), model), len(texts)
    ):
        expected = reference_log_likelihood(model, split_words(row["text"]))
        assert row["log_likelihood"] == pytest.approx(expected, rel=1e-4)


def test_loss_with_many_partitions_matches_single_partition(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    rng = random.Random(6)
    original = [
        split_words(row.text) for row in docs.filter("doc_id % 10 = 0").collect()
    ]
    shuffled = [rng.sample(words, len(words)) for words in original]
    eval_docs = table(
        spark,
        enumerate(" ".join(map(" ".join, corpus)) for corpus in (original, shuffled)),
    )
    losses = []
    for n_partitions in (1, 32):
        scored_df = score_documents(
            eval_docs, train_masked_model(docs.repartition(n_partitions))
        )
        losses.append(
            [
                math.log(row["perplexity"])
                for row in collect_in_input_order(scored_df, 2)
            ]
        )
    assert losses[1] == pytest.approx(losses[0], rel=0.05)
    assert all(
        original_loss + 0.5 < shuffled_loss for original_loss, shuffled_loss in losses
    )


def test_averaged_replicas_learn_bidirectional_context(spark):
    rng = random.Random(7)
    docs = table(
        spark, enumerate(generate_phrases(rng, 25) for _ in range(900)), partitions=6
    )
    model = train_masked_model(
        docs, NETWORK_SHAPE, TrainingConfig(rounds=2, bytes_per_copy=1, batch_size=32)
    )
    assert (
        score_documents(table(spark, [(0, generate_phrases(rng, 200))]), model)
        .first()
        .perplexity
        < 1.3
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = MaskedModel.load(spark, str(tmp_path / "model"))
    docs = table(
        spark,
        enumerate(
            [generate_phrases(random.Random(3), 20), "An unheard-of wording.", None]
        ),
    )
    before, after = (
        collect_in_input_order(score_documents(docs, m), 3) for m in (model, loaded)
    )
    assert before == after


def test_rare_word_counts_are_exact_and_scores_increase_with_frequency(
    spark, small_blocks
):
    words = [f"common{n}" for n in range(NETWORK_SHAPE.n_tokens)] * 60 + [
        f"rare{n}" for n in range(900)
    ]
    words += ["abcdef"] * 41 + ["bcdefa"] * 5 + ["cdefab"]
    random.Random(2).shuffle(words)
    docs = table(spark, [(n, " ".join(words[n::40])) for n in range(40)])
    model = train_masked_model(docs, NETWORK_SHAPE, TrainingConfig(rounds=1))
    word_counts = count_words(docs.select("text")).collect()
    assert {row.word.decode(): row.n for row in word_counts} == Counter(words)

    # The four words are anagrams, so any score difference comes from the training corpus.
    eval_docs = table(spark, enumerate(["abcdef", "bcdefa", "cdefab", "defabc"]))
    rows = collect_in_input_order(score_documents(eval_docs, model), 4)
    frequent_score, rare_score, singleton_score, unseen_score = (
        row["log_likelihood"] for row in rows
    )
    assert frequent_score - rare_score > math.log(40 / 4)
    assert rare_score > max(singleton_score, unseen_score)


def test_continuation_probabilities_sum_to_prefix_probability():
    pairs = np.column_stack(
        [np.full(NETWORK_SHAPE.n_tokens, 17), np.arange(NETWORK_SHAPE.n_tokens)]
    )
    spellings = Spellings.of(
        NETWORK_SHAPE, pairs.ravel(), np.arange(0, pairs.size + 1, 2)
    )
    windows = np.tile([3, NETWORK_SHAPE.n_tokens, 20, 0], (pairs.size, 1))
    prediction = predict(random_weights(), windows, np.arange(pairs.size), spellings)
    first, second = prediction.log_probabilities.reshape(pairs.shape).T
    # The prediction for the first token must not depend on the second.
    assert first == pytest.approx(first[0])
    assert np.exp(first + second).sum() == pytest.approx(np.exp(first[0]))


def test_empty_input_returns_usable_model_and_no_rows(spark, no_documents):
    model = train_masked_model(no_documents, NETWORK_SHAPE, TrainingConfig(rounds=1))
    assert score_documents(no_documents, model).collect() == []
    assert score_documents(table(spark, [(1, "a b")]), model).first().log_likelihood < 0
