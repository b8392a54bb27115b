"""Group spelling variants by mapping rare words to a much more frequent word at edit distance 1.

Words are compared in dense tiles (``edit_tiles``), but only within *buckets*. A bucket is keyed by
the length of the longer word, a range of edit positions, and the prefix and suffix outside that
range. Each pair at edit distance 1 belongs to exactly one bucket: the one whose range contains its
first mismatch. Oversized buckets are bisected until they are small enough, so the work is linear
rather than quadratic in the vocabulary size. Word pairs are never materialized or shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from gradeloom.llm.edit_tiles import find_single_edit_neighbors
from gradeloom.llm.tables import (
    OperatorInput,
    column_named,
    materialize,
    make_arrow_table_builder,
)
from gradeloom.operators.skew import (
    repartition_for_expansion,
    lookup_join,
    repartition_small_scan,
)

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]+"

_BUCKET_KEY = ["size", "low", "high", "bucket"]
_NEIGHBORS_SCHEMA = "word string, n long, n_near long, best_n long, best string"


def extract_words(
    docs: DataFrame,
    pattern: str = LATIN_LETTERS,
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one ``word`` row per match of ``pattern`` in each text, after ASCII lowercasing.

    Null and empty texts produce no rows, and duplicate rows are not deduplicated. A task holds the
    words of one text in memory at a time.
    """
    source = OperatorInput(docs, carry, ["word"])
    texts = repartition_small_scan(source.select(text=source[text_col].cast("string")))
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    words = explode(regexp_extract_all(lowercased, lit(pattern), 0))
    return source.result(texts.withColumn("word", words))


def group_spelling_variants(
    words: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    bucket_words: int = 256,
    word_col: str = "word",
) -> DataFrame:
    """Count ``words`` (one occurrence per row) and map each to its canonical spelling.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    Null and empty words are always dropped, and other columns are ignored. Two words are
    *neighbors* if they differ by one inserted, deleted or substituted code point. A word's *form*
    is its most frequent neighbor (ties go to the first in code point order), provided that neighbor
    is at least ``ratio`` times as frequent.

    Words are never truncated, and comparing a bucket takes about 30 bytes per code point. Empty
    input gives empty output. ``bucket_words`` limits the work per task and never affects the result.

    Returns:
        One row per ``word``: its ``form`` or null, the ``root`` of its chain of forms (the word
        itself if it has no form), its count ``n``, its neighbor count ``n_near``, and the form's
        count ``form_n``.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variants, or their chains would not end"
        )
    vocabulary = materialize(
        words.select(column_named(word_col).cast("string").alias("word"))
        .filter(length("word") >= max(1, min_length))
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    neighbors = (
        repartition_for_expansion(_assign_buckets(vocabulary, bucket_words), ["bucket"])
        .sortWithinPartitions(*_BUCKET_KEY, desc("n"), "word")
        .mapInArrow(_make_neighbor_finder(), _NEIGHBORS_SCHEMA)
    )
    best_neighbor = F.min(
        when(col("n_near") > 0, struct((-col("best_n")).alias("rarity"), "best"))
    )
    form = when(-col("best.rarity") >= ratio * col("n"), col("best"))
    word_forms = materialize(
        neighbors.unionByName(
            vocabulary.withColumn("n_near", lit(0)), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), best_neighbor.alias("best"))
        .withColumns({"form": form["best"], "form_n": -form["rarity"]})
        .drop("best")
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _assign_buckets(vocabulary: DataFrame, bucket_words: int) -> DataFrame:
    """Assign each word to its buckets, as both the longer and the shorter word of a pair.

    A single-position range cannot be bisected, but its bucket holds at most alphabet size + 1 words.
    """
    sizes = explode(array(length("word"), length("word") + 1))
    entries = vocabulary.withColumn("size", sizes).selectExpr(
        "*", "0 AS low", "size AS high"
    )
    finalized = []
    while True:
        entries = _bisect_buckets(entries)
        counts = entries.filter("high - low > 1").groupBy("bucket").count()
        oversized = materialize(
            counts.filter(col("count") > bucket_words).select("bucket")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(lookup_join(entries, oversized, ["bucket"], "anti"))
        entries = materialize(
            lookup_join(entries, oversized, ["bucket"], "semi").drop("bucket")
        )


def _bisect_buckets(entries: DataFrame) -> DataFrame:
    midpoint = "int((low + high) div 2)"
    halves = f"inline(array(struct(low, {midpoint} AS high), struct({midpoint} AS low, high)))"
    bucket = (
        "xxhash64(size, low, high, left(word, low), right(word, size - high)) AS bucket"
    )
    bisected = entries.selectExpr("word", "n", "size", halves)
    return bisected.filter("low < high").selectExpr("*", bucket)


def _make_neighbor_finder():
    """Build a ``mapInArrow`` function that emits ``_NEIGHBORS_SCHEMA`` rows.

    Its input must be sorted by bucket, then by descending word count.
    """
    build_table = make_arrow_table_builder(_NEIGHBORS_SCHEMA)

    def find_neighbors(table: pa.Table, bucket_ids: np.ndarray) -> list[pa.RecordBatch]:
        candidate_idx = np.flatnonzero(np.bincount(bucket_ids)[bucket_ids] > 1)
        table, bucket_ids = table.take(candidate_idx), bucket_ids[candidate_idx]
        key_arrays = (table[name].to_numpy() for name in _BUCKET_KEY[:-1])
        counts, best_idx = find_single_edit_neighbors(
            table["word"].to_pylist(), bucket_ids, *key_arrays
        )
        matched = table.filter(counts > 0)
        best = table.take(best_idx[counts > 0])
        neighbor_cols = {
            "n_near": counts[counts > 0],
            "best_n": best["n"],
            "best": best["word"],
        }
        return build_table(
            {"word": matched["word"], "n": matched["n"], **neighbor_cols}
        ).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.concat_tables([*pending, pa.table(batch)])
            keys = np.column_stack([table[name].to_numpy() for name in _BUCKET_KEY])
            bucket_ids = np.append(0, np.cumsum((keys[1:] != keys[:-1]).any(axis=1)))
            last_bucket_start = int(np.searchsorted(bucket_ids, bucket_ids[-1]))
            yield from find_neighbors(
                table[:last_bucket_start], bucket_ids[:last_bucket_start]
            )
            pending = [table[last_bucket_start:]]
        for table in pending:
            yield from find_neighbors(table, np.zeros(len(table), np.int64))

    return process_partition


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form, doubling the hops on each iteration."""
    links = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = materialize(
            lookup_join(links, links.toDF("root", "further"), ["root"], "left")
        )
        links = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return links
