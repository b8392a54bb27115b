import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradeloom.llm import repeats
from gradeloom.llm.interval_tree import (
    build_enhanced_suffix_array,
    find_maximal_repeats,
)
from gradeloom.llm.repeat_groups import find_repeat_groups
from gradeloom.llm.suffix_dedup import remove_duplicate_bytes
from gradeloom.llm.texts import Texts
from tests.llm.corpora import (
    apply_random_edits,
    collect_in_input_order,
    mixed_corpus,
    random_text,
    table,
)


def reference_removed_bytes(texts, length):
    ngrams_by_doc = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for text, ngrams in zip(texts, ngrams_by_doc):
        removed_mask = bytearray(len(text))
        for i in (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1):
            removed_mask[i : i + length] = b"\x01" * length
        yield {i for i, flag in enumerate(removed_mask) if flag}


def brute_force_maximal_repeats(texts, min_length):
    """Return the length and occurrences of each repeat that is both left- and right-maximal."""
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:end]].append((doc_id, start))

    def is_maximal_at(occurrences, offset):
        adjacent = {
            dict(enumerate(texts[doc_id])).get(start + offset)
            for doc_id, start in occurrences
        }
        return None in adjacent or len(adjacent) > 1

    return {
        (len(substring), frozenset(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and is_maximal_at(occurrences, -1)
        and is_maximal_at(occurrences, len(substring))
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", max_size=25), min_size=1, max_size=5), st.integers(1, 4)
)
def test_maximal_repeats_match_brute_force(strings, min_length):
    texts = Texts.of(pa.array(strings))
    doc_offsets = [
        (doc_id, offset)
        for doc_id, string in enumerate(strings)
        for offset in range(len(string))
    ]
    suffix_array = build_enhanced_suffix_array(texts, min_length)
    actual = [
        (
            length,
            frozenset(
                doc_offsets[pos] for pos in suffix_array.positions[first : first + size]
            ),
        )
        for length, first, size in find_maximal_repeats(suffix_array, min_length)
    ]
    assert len(actual) == len(set(actual))
    assert set(actual) == brute_force_maximal_repeats(strings, min_length)


@pytest.mark.parametrize("length, bucket_rows", [(200, 1024), (200, 3), (13, 20)])
def test_deduplication_matches_brute_force(
    spark, small_blocks, configure, length, bucket_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rows = mixed_corpus(bucket_rows)
    texts = [(text or "").encode() for _, text in rows]
    deduped_df = remove_duplicate_bytes(table(spark, rows), length, bucket_rows)
    for row, text, removed in zip(
        collect_in_input_order(deduped_df, len(rows)),
        texts,
        reference_removed_bytes(texts, length),
    ):
        assert row["kept"] == bytes(
            byte for i, byte in enumerate(text) if i not in removed
        )
        assert (row["n_bytes"], row["n_removed"]) == (len(text), len(removed))
        assert [span["start"] for span in row["spans"]] == sorted(
            removed - {i + 1 for i in removed}
        )
        assert [span["end"] for span in row["spans"]] == sorted(
            {i + 1 for i in removed} - removed
        )


@pytest.mark.parametrize("n_edits", [0, 3], ids=["copies", "near copies"])
def test_suffix_array_size_is_bounded_with_thousands_of_duplicates(
    spark, monkeypatch, n_edits
):
    rng = random.Random(n_edits)
    max_bucket_sizes = []
    original_scan = repeats._scan

    def scan_spy(search, excerpts):
        bucket_sizes_df = excerpts.groupBy("bucket").agg(
            F.sum(F.size("origins")).alias("n")
        )
        max_bucket_sizes.append(bucket_sizes_df.agg(F.max("n")).first()[0] or 0)
        return original_scan(search, excerpts)

    monkeypatch.setattr(repeats, "_scan", scan_spy)
    base_text = random_text(rng, 70)
    texts = [apply_random_edits(rng, base_text, n_edits) for _ in range(5_000)]
    deduped_rows = collect_in_input_order(
        remove_duplicate_bytes(table(spark, enumerate(texts)), 200, 256), 5_000
    )
    encoded = [text.encode() for text in texts]
    for row, text, removed in zip(
        deduped_rows, encoded, reference_removed_bytes(encoded, 200)
    ):
        assert row["kept"] == bytes(
            byte for i, byte in enumerate(text) if i not in removed
        )
    assert 0 < max(max_bucket_sizes) <= 2 * 256
    assert len(max_bucket_sizes) > 2 if n_edits else len(max_bucket_sizes) == 2


def test_near_duplicates_produce_at_most_one_span_per_excerpt(spark, monkeypatch):
    rng = random.Random(4)
    calls = []
    original_by_stand_ins = repeats._by_stand_ins

    def by_stand_ins_spy(search, excerpts, width):
        calls.append(
            (excerpts, spans := original_by_stand_ins(search, excerpts, width))
        )
        return spans

    monkeypatch.setattr(repeats, "_by_stand_ins", by_stand_ins_spy)
    base_text = random_text(rng, 70)
    texts = 200 * [base_text] + [
        apply_random_edits(rng, base_text, 1) for _ in range(200)
    ]
    remove_duplicate_bytes(table(spark, enumerate(texts)), 200, 64)
    excerpts, spans = calls[-1]
    assert 0 < spans.count() <= excerpts.agg(F.sum(F.size("origins"))).first()[0]


def test_nested_repeats_report_full_length_and_all_occurrences(spark, small_blocks):
    rng = random.Random(1)
    inner = random_text(rng, 80)
    outer = f"<{inner}({random_text(rng, 300)}){inner}>"
    texts = [f"{'.' * n}{chr(65 + n)}{inner}{chr(65 + n)}" for n in range(9)] + [
        outer,
        outer,
        None,
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(
        table(spark, enumerate(texts)), bucket_rows=4
    ).collect():
        groups[row.group_id, row.length, row.n_occurrences].add((row.doc_id, row.start))
    inner_length = len(inner.encode())
    outer_length = len(outer.encode())
    nested_occurrences = {
        (doc_id, start)
        for doc_id in (9, 10)
        for start in (1, outer_length - inner_length - 1)
    }
    assert sorted((*key[1:], occurrences) for key, occurrences in groups.items()) == [
        (inner_length, 13, {(n, n + 1) for n in range(9)} | nested_occurrences),
        (outer_length, 2, {(9, 0), (10, 0)}),
    ]


@pytest.mark.parametrize("bucket_rows", [1024, 2])
def test_returns_one_group_per_maximal_repeat(spark, bucket_rows):
    # Synthetic texts. The first two share a substring made of passages that all occur elsewhere too.
    rng = random.Random(2)
    shared = "cdefghijklmnopqrstuvwxyz0123456789"
    texts = [
        f"<{shared}>",
        f"[{shared}]",
        *(shared[start : start + 14] for start in range(0, 21, 2)),
    ]
    texts += ["".join(rng.choices("ab", k=60)) for _ in range(5)]
    texts += [texts[-1], "=" * 30, "\u00e9\u00e8" * 8, "", None]
    groups = defaultdict(list)
    for row in find_repeat_groups(
        table(spark, enumerate(texts)), 6, bucket_rows
    ).collect():
        groups[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    actual = [
        (length, frozenset(occurrences))
        for (_, length, _), occurrences in groups.items()
    ]
    assert (len(shared), {(0, 1), (1, 1)}) in actual
    expected = brute_force_maximal_repeats([(text or "").encode() for text in texts], 6)
    assert Counter(actual) == Counter(expected)
    assert all(size == len(occurrences) for (*_, size), occurrences in groups.items())


def test_empty_input_returns_no_rows(no_documents):
    assert remove_duplicate_bytes(no_documents).collect() == []
