import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gradeloom.llm import edit_tiles
from gradeloom.llm.spelling_variants import group_spelling_variants, extract_words
from tests.llm import plain_spellings as plain
from tests.llm.corpora import lower, edge_case_texts, table
from tests.support.tables import assert_same_rows


def match_in_single_bucket(words, size):
    fields = (np.full(len(words), value) for value in (0, size, 0, size))
    counts, first_neighbors = edit_tiles.find_single_edit_neighbors(words, *fields)
    return list(zip(counts.tolist(), first_neighbors.tolist()))


def brute_force_matches(words, size):
    for word in words:
        is_neighbor = [
            plain.is_one_edit_apart(word, w) and size in (len(word), len(w))
            for w in words
        ]
        yield sum(is_neighbor), [*is_neighbor, True].index(True)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00ÿ😀", min_size=3, max_size=4), unique=True, max_size=120)
)
def test_single_edit_neighbors_match_brute_force(words):
    assert match_in_single_bucket(words, 4) == list(brute_force_matches(words, 4))


def test_finds_pairs_across_tile_boundaries(monkeypatch):
    monkeypatch.setattr(edit_tiles, "_TILE_CELLS", 60)
    words = [f"ab{chr(code)}cd" for code in range(0x4E00, 0x4E20)] + [
        "abcd",
        "abccd",
        "xbcd",
    ]
    assert match_in_single_bucket(words, 5) == list(brute_force_matches(words, 5))


def test_forms_and_roots_match_hand_computed_values(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colors": 6,
        "dolors": 3,
        "colon": 12,
        "colos": 3,
    }
    docs = table(spark, [(1, f"{word.upper()}, " * n) for word, n in counts.items()])
    docs = docs.union(table(spark, [(2, "colo colo colo coloor coloor")]))
    assert sorted(
        map(tuple, group_spelling_variants(extract_words(docs)).collect())
    ) == [
        ("colon", None, "colon", 12, 2, None),
        ("color", "colour", "colour", 12, 4, 24),
        ("colors", "color", "colour", 6, 3, 12),
        ("colos", "colon", "colon", 3, 3, 12),
        ("colour", None, "colour", 24, 1, None),
        ("dolors", "colors", "colour", 3, 1, 6),
    ]


@pytest.mark.parametrize("bucket_words, min_length", [(256, 5), (6, 1)])
def test_groups_match_all_pairs_reference(spark, configure, bucket_words, min_length):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(bucket_words)
    vocabulary = [
        "".join(rng.choices("aaabbé😀～", k=rng.randint(1, 7))) for _ in range(900)
    ]
    words = [
        word
        for word in vocabulary
        for _ in range(rng.choice([1, 2, 3, 3, 6, 7, 12, 30]))
    ]
    words += [
        f"{'x' * step}{'y' * (9 - step)}" for step in range(8) for _ in range(3 << step)
    ]
    long_word = "".join(rng.choices("abc", k=70_000))
    words += (
        [long_word] * 6 + [long_word[1:], f"{long_word[:-1]}z"] * 3 + [None, ""] * 5
    )
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    words_df = words_df.withColumns(
        dict.fromkeys(["n", "size", "bucket", "form"], lit("mine"))
    )
    grouped_df = group_spelling_variants(
        words_df, min_length, bucket_words=bucket_words
    )
    assert_same_rows(grouped_df, plain.groups(words, min_length))


def test_extracts_words_from_edge_case_texts(spark):
    texts = [*edge_case_texts(), "ÉCOLE d'Été 3×4 Straße ĀB", "long " * 50_000]
    rows = extract_words(table(spark, enumerate(texts)), carry=["doc_id"]).collect()
    assert sorted(map(tuple, rows)) == sorted(
        (doc_id, word)
        for doc_id, text in enumerate(texts)
        for word in re.findall("[A-Za-zÀ-ÿ]+", lower(text))
    )


def test_empty_input_returns_no_rows(no_documents):
    assert group_spelling_variants(extract_words(no_documents)).collect() == []


def test_rejects_ratio_that_allows_cycles(no_documents):
    with pytest.raises(ValueError, match="commoner"):
        group_spelling_variants(extract_words(no_documents), ratio=1)
