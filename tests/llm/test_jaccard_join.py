import random
from collections import Counter
from itertools import combinations

import pytest

from gradeloom.llm import jaccard_join
from gradeloom.llm.jaccard_join import near_duplicate_groups, find_similar_pairs
from tests.llm.corpora import (
    apply_random_edits,
    collect_in_input_order,
    lower,
    mixed_corpus,
    random_text,
    table,
    split_words,
)


def shingles(text, width=5):
    words = split_words(lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def links(shingle_sets, threshold_pct):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            yield i, j


def generate_near_duplicates(rng, n_words, n_texts):
    """Generate texts by lightly editing earlier ones, so many pairs are near the threshold."""
    texts = [random_text(rng, n_words)]
    while len(texts) < n_texts:
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 5)))
    return texts


@pytest.mark.parametrize("count_links", [False, True])
def test_groups_match_brute_force(spark, small_blocks, count_links):
    rng = random.Random(3)
    unique_words = [f"w{n}" for n in range(44)]
    # Sharing 30 of 40 shingles is exactly at the threshold; 29 of 40 is below it.
    boundary_cases = [unique_words, unique_words[:34], unique_words[11:]]
    texts = [
        *generate_near_duplicates(rng, 100, 150),
        *(" ".join(words) for words in boundary_cases),
    ]
    rows = mixed_corpus() + list(enumerate(texts, 1000))
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in links(shingle_sets, 75):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    assert labels[-3] == labels[-2] != labels[-1]

    groups_df = near_duplicate_groups(table(spark, rows), count_links=count_links)
    result = collect_in_input_order(groups_df, len(rows))
    degrees = Counter(node for edge in links(shingle_sets, 75) for node in edge)
    expected = [degrees[index] if count_links else None for index in range(len(rows))]
    assert [row.get("n_links") for row in result] == expected
    for row, shingle_set, label in zip(result, shingle_sets, labels):
        ids = [doc_id for (doc_id, _), other in zip(rows, labels) if other == label]
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        assert (row["n_shingles"], row["component_id"]) == (len(shingle_set), min_id)
        assert row["component_size"] == len(ids)
        assert not row["kept"] or row["doc_id"] == min_id
    assert Counter(
        label for row, label in zip(result, labels) if row["kept"]
    ) == Counter(set(labels))


def generate_templated_texts(rng, n_texts):
    """Generate 400-word texts in which every tenth word is one of three random variants.

    Any two texts have a Jaccard similarity of about 0.5.
    """
    return [
        " ".join(
            f"w{n}" if n % 10 != 5 else f"slot{n}-{rng.randrange(3)}"
            for n in range(400)
        )
        for _ in range(n_texts)
    ]


def test_prunes_candidate_pairs_for_templated_texts(spark, monkeypatch):
    rng = random.Random(5)
    candidate_counts = []
    real_verified = jaccard_join._Index.verified
    texts = generate_templated_texts(rng, 300)
    texts += [apply_random_edits(rng, text, 13) for text in texts[:30]]

    def spy_verified(index, pairs):
        candidate_counts.append(pairs.distinct().count())
        return real_verified(index, pairs)

    monkeypatch.setattr(jaccard_join._Index, "verified", spy_verified)
    groups_df = near_duplicate_groups(table(spark, enumerate(texts)))
    matches = (
        groups_df.filter("component_id != doc_id")
        .select("component_id", "doc_id")
        .collect()
    )
    assert sorted(matches) == list(links([shingles(text) for text in texts], 75))
    assert 0 < len(matches) < 30
    assert sum(candidate_counts) < 0.05 * len(texts) * (len(texts) - 1) / 2


def test_finds_all_pairs_across_tile_boundaries(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_SIDE", 4)
    texts = generate_near_duplicates(random.Random(4), 30, 60)
    texts += [texts[0].replace("k", "K"), None]
    sets = [shingles(text, 2) for text in texts]
    pairs_df, classes_df = find_similar_pairs(
        table(spark, enumerate(texts)), 0.6, width=2, n_orders=4
    )
    assert dict(classes_df.collect()) == {
        doc_id: sets.index(s) for doc_id, s in enumerate(sets)
    }
    assert sorted(map(tuple, pairs_df.collect())) == [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in links(sets, 60)
        if (sets.index(sets[i]), sets.index(sets[j])) == (i, j)
    ]


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_rows(no_documents, count_links):
    assert near_duplicate_groups(no_documents, count_links=count_links).collect() == []
