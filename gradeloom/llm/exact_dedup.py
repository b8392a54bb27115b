"""Exact deduplication that resolves the most frequent texts without shuffling them.

Per-task Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly and
the winning row of each is broadcast, so their rows are resolved map-side. Only the remaining rows
are shuffled by digest, and none of their groups exceeds ``1 / (counters + 1)`` of all rows.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    struct,
)

from gradeloom.llm.tables import OperatorInput, materialize

# A counter takes about 100 bytes, so this bounds the broadcast at 100 MB.
_MAX_COUNTERS = 1_000_000
_RESULT_COLUMNS = ("keep_id", "group_size", "kept", "digest")


def mark_exact_duplicates(
    docs: DataFrame,
    counters: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Annotate each row with the row to keep from its duplicate group: the one with the largest id.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. Null
    ids rank lowest. If rows tie on the id, exactly one is kept. Texts of any length are hashed in
    full, using a few times their size in memory. Empty input gives empty output.

    Returns:
        One row per input row with the ``carry`` columns, ``keep_id``, ``group_size``, ``kept`` and
        ``digest``, the binary SHA-256 of the normalised text in UTF-8.
    """
    source = OperatorInput(docs, carry, _RESULT_COLUMNS)
    row_id = monotonically_increasing_id()
    digest = _digest(source[text_col])
    rows = materialize(source.select(id=source[id_col], serial=row_id, digest=digest))
    aggregates = {"winner": F.max(struct("id", "serial")), "group_size": count("*")}
    heavy_hitters = _aggregate_heavy_hitters(rows, counters, aggregates)
    tail_rows = rows.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            name: agg.over(Window.partitionBy("digest"))
            for name, agg in aggregates.items()
        }
    )
    keep_columns = {
        "keep_id": col("winner.id"),
        "kept": col("winner.serial") == col("serial"),
    }
    return source.result(
        rows.join(heavy_hitters, "digest")
        .unionByName(tail_rows)
        .withColumns(keep_columns)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    counters: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with exactly the columns of ``docs``."""
    source = OperatorInput(docs, None, ())
    rows = source.select(id=source[id_col], digest=_digest(source[text_col]))
    aggregates = {"winner": F.max("id"), "group_size": count("*")}
    heavy_hitters = _aggregate_heavy_hitters(
        materialize(rows.select("digest", "id")), counters, aggregates
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy(desc("id")))
    return source.result(
        rows.join(heavy_hitters, "digest", "left")
        .filter(col("winner").isNull() | (col("id") == col("winner")))
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )


def find_frequent_digests(rows: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` digests, including all with frequency above ``1 / (counters + 1)``.

    Summaries are merged by summing their counters and keeping the largest (Agarwal et al.,
    "Mergeable summaries", 2012).
    """
    if not 1 <= counters <= _MAX_COUNTERS:
        raise ValueError(f"counters must be between 1 and {_MAX_COUNTERS}")
    return (
        rows.select("digest")
        .mapInArrow(
            partial(_misra_gries, counters=counters), "digest binary, weight long"
        )
        .groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(desc("weight"), "digest")
        .limit(counters)
        .select("digest")
    )


def _aggregate_heavy_hitters(
    rows: DataFrame, counters: int, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute exact ``aggregates`` for frequent, duplicated digests; at most ``counters`` rows."""
    return broadcast(
        materialize(
            rows.join(
                broadcast(find_frequent_digests(rows, counters)), "digest", "left_semi"
            )
            .groupBy("digest")
            .agg(*(agg.alias(name) for name, agg in aggregates.items()))
            .filter(col("group_size") > 1)
        )
    )


def _digest(text: Column) -> Column:
    @arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        normalised = pc.ascii_lower(texts.fill_null(""))
        return pa.array(
            [hashlib.sha256(t.as_buffer()).digest() for t in normalised], pa.binary()
        )

    return digest(text.cast("string"))


def _misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Count digests, decrementing all counts as needed to keep at most ``counters`` entries."""
    summary = pa.schema({"digest": pa.binary(), "weight": pa.int64()}).empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        summed = grouped.aggregate([("weight", "sum")])
        weights = summed["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([summed["digest"], weights], schema=summary.schema).filter(
            weights > 0
        )
    yield from summary.to_batches()
