import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.llm.arrays import distinct_rows, merge_spans
from gradeloom.llm.blocks import Blocks
from gradeloom.llm.texts import Texts
from tests.llm.corpora import table, split_words

property_settings = settings(deadline=None, database=None)
small_ints = st.integers(0, 3)


@property_settings
@given(st.lists(st.none() | st.text(" \t\r\x00\x0eaé\u00a0", max_size=12), max_size=6))
def test_words_respect_text_boundaries_and_hash_by_content(strings):
    texts = Texts.of(pa.array(["skipped", *strings], pa.string())[1:])
    words = texts.words()
    tokens = [
        word.decode() for word in texts.slices(words.starts, words.ends).to_pylist()
    ]
    tokens_per_text = [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert tokens_per_text == [split_words(string) for string in strings]
    hashes = texts.hashes(words.starts, words.ends)
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@property_settings
@given(st.lists(st.tuples(small_ints, small_ints)))
def test_distinct_rows_handles_first_hash_collisions(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 2)
    distinct, inverse_indices = distinct_rows(keys)
    assert list(map(tuple, distinct.tolist())) == sorted(set(rows))
    assert (distinct[inverse_indices] == keys).all()


@property_settings
@given(st.lists(st.tuples(small_ints, st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(doc_ids, starts, starts + lengths)))
    covered = {(doc, start + n) for doc, start, length in spans for n in range(length)}
    assert [
        (doc, pos) for doc, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not any((doc, end) in covered for doc, _, end in merged)


@pytest.mark.parametrize("keys_per_shard", [2_000_000, 25], ids=["direct", "by relays"])
@pytest.mark.parametrize("n_hashes", [1, 2])
def test_counts_hot_key_without_shuffling_text(
    spark, small_blocks, capsys, monkeypatch, n_hashes, keys_per_shard
):
    monkeypatch.setattr("gradeloom.llm.blocks._KEYS_PER_SHARD", keys_per_shard)
    rows = [(7, "hot" if n % 3 else f"text {n % 1000}") for n in range(4000)]
    blocks = Blocks.of(table(spark, rows).select("text"), "text")
    assert (
        max(row["count"] for row in blocks.rows.groupBy("block").count().collect())
        < 200
    )

    def hash_documents(texts):
        spans = texts.bounds[:-1], texts.bounds[1:]
        return (
            np.column_stack([texts.hashes(*spans, seed) for seed in range(n_hashes)]),
            None,
        )

    def to_count_column(block, context, counts):
        return {"n": counts}

    counts_df = blocks.with_counts(
        hash_documents, to_count_column, "n long", 5, carry=["text"]
    )
    assert dict(counts_df.collect()) == Counter(text for _, text in rows)
    counts_df.explain("formatted")
    plan = capsys.readouterr().out
    assert ("relay#" in plan) == (keys_per_shard == 25)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)
