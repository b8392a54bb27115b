import hashlib
from collections import Counter

import pytest

from gradeloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_frequent_digests,
    mark_exact_duplicates,
)
from tests.llm.corpora import collect_in_input_order, lower, mixed_corpus, table


@pytest.mark.parametrize("counters", [2, 4096])
def test_keeps_largest_id_per_duplicate_group(spark, counters):
    hot_key_rows = [
        (1000 + n % 90, "Hot TEXT" if n % 2 else "hot text") for n in range(200)
    ]
    rows = mixed_corpus() + hot_key_rows
    result = collect_in_input_order(
        mark_exact_duplicates(table(spark, rows), counters), len(rows)
    )
    texts = [lower(text) for _, text in rows]
    for row, text in zip(result, texts):
        ids = [doc_id for (doc_id, _), other in zip(rows, texts) if other == text]
        assert row["keep_id"] == max((i for i in ids if i is not None), default=None)
        assert row["group_size"] == len(ids)
        assert row["digest"] == hashlib.sha256(text.encode()).digest()
        assert not row["kept"] or row["doc_id"] == row["keep_id"]
    assert Counter(text for row, text in zip(result, texts) if row["kept"]) == Counter(
        set(texts)
    )

    deduplicated = drop_exact_duplicates(table(spark, rows), counters).collect()
    assert Counter((row.doc_id, lower(row.text)) for row in deduplicated) == Counter(
        (row["doc_id"], text) for row, text in zip(result, texts) if row["kept"]
    )


def test_finds_all_frequent_digests(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    digests = (
        [b"first"] * 210 + [b"second"] * 210 + [b"%d" % (n // 20) for n in range(580)]
    )
    df = spark.createDataFrame([(digest,) for digest in digests], "digest binary")
    frequent = {
        bytes(row.digest) for row in find_frequent_digests(df, counters=4).collect()
    }
    assert {b"first", b"second"} <= frequent and len(frequent) <= 4


def test_output_column_replaces_input_column_with_same_name(spark):
    docs = spark.createDataFrame(
        [(1, "a", "old")], "doc_id long, text string, KEPT string"
    )
    assert (
        mark_exact_duplicates(docs).columns
        == "doc_id text keep_id group_size kept digest".split()
    )


def test_empty_input_returns_no_rows(no_documents):
    assert mark_exact_duplicates(no_documents).collect() == []
