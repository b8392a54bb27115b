import random
from collections import Counter

import pytest

from gradeloom.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpora import (
    collect_in_input_order,
    mixed_corpus,
    random_text,
    table,
    split_words,
)


def reference_kept_words(texts, window):
    documents = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(d[i : i + window]) for i in range(len(d) - window + 1)]
        for d in documents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(documents, ngrams_by_doc):
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [35, 4])
def test_deduplication_matches_brute_force(spark, small_blocks, window):
    rng, rows = random.Random(window), mixed_corpus(window)
    # Duplicate a passage exactly one window long at every pair of offsets within a period.
    for offsets in ((a, b) for a in range(21) for b in range(a + 1)):
        passage = random_text(rng, window)
        rows += [
            (1, f"{random_text(rng, offset)} {passage} {random_text(rng, 2)}")
            for offset in offsets
        ]
    result = collect_in_input_order(
        remove_repeated_passages(table(spark, rows), window), len(rows)
    )
    for row, expected_words in zip(
        result, reference_kept_words([text for _, text in rows], window)
    ):
        assert split_words(row["kept_text"]) == expected_words
        assert (
            row["n_words"]
            == len(split_words(row["text"]))
            == len(expected_words) + row["n_removed"]
        )
        assert row["n_removed"] or row["kept_text"] == row["text"]


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
