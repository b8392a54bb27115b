"""Skew-tolerant row numbering within groups, as a single lazy plan.

A window function processes each group in a single task. That suits nearly all groups, but not an
exam that holds a tenth of the table. Such a group is range-partitioned on its sort key. Each range
is numbered in its own task, offset by the cumulative row count of the preceding ranges.

Range boundaries depend only on the row values, so a retried task computes the same ones and no
intermediate result has to be materialised. If no group is large, adaptive query execution prunes
that branch of the plan before it reads a row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gradeloom.operators.skew import repartition_for_expansion, row_number_within
from gradeloom.session import get_max_group_rows, shuffle_partitions

_RANGES_PER_TASK = 16
_MAX_RANGES = 1 << 16


def with_position(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    sized_by: DataFrame | None = None,
    ranges: Column | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. Tied rows must be duplicates.

    Args:
        rows: the rows to number. Select the required columns first, since all of them are read.
        group: the grouping columns. Null is treated as a regular value.
        order: the sort keys, each ascending with nulls first.
        sized_by: a table that is cheaper to read than ``rows``, with at least as many rows per
            group and the columns of ``order``. It only affects how the work is partitioned.
        ranges: a range id that is non-decreasing in ``order``, where the distinct rows of each
            range fit in one task. By default, range boundaries are sampled from the sort keys.
    """
    key = struct(*order)
    stride = max(1, get_max_group_rows(rows.sparkSession) // _RANGES_PER_TASK)
    boundary = (
        when(xxhash64(*group, key) % stride == 0, key) if ranges is None else lit(0)
    )
    large_groups = broadcast(
        _compute_large_group_boundaries(
            rows if sized_by is None else sized_by, group, boundary
        )
    )
    is_large = struct(*group).eqNullSafe(col("_group"))

    small_ranked = rows.join(large_groups, is_large, "anti").withColumn(
        "position", row_number_within(group, order)
    )
    # Unlike the inner join, the semi join is pushed down below any shuffle upstream of ``rows``.
    large_rows = rows.join(large_groups, is_large, "semi").join(large_groups, is_large)
    large_rows = (
        _with_range_index(large_rows, key)
        if ranges is None
        else large_rows.withColumn("_range", ranges)
    )
    deduplicated = large_rows.groupBy(*rows.columns, "_range").agg(
        count("*").alias("_copies")
    )
    large_ranked = _explode_duplicates(_with_last_position(deduplicated, group, order))
    return small_ranked.union(large_ranked.select(*small_ranked.columns))


def _max_range_boundaries(rows: DataFrame) -> int:
    return (
        min(_RANGES_PER_TASK * shuffle_partitions(rows.sparkSession), _MAX_RANGES) - 1
    )


def _compute_large_group_boundaries(
    rows: DataFrame, group: Sequence[str], cut: Column
) -> DataFrame:
    """Return each ``_group`` too large for one task, with its sorted range boundaries (``_cuts``).

    The result holds at most ``_max_range_boundaries`` groups and boundaries in total, so it can be
    broadcast. More would not help: an omitted group has a smaller share of the rows than any task.
    """
    counts = rows.groupBy(struct(*group).alias("_group"), cut.alias("_cut")).count()
    return (
        counts.withColumn("size", F.sum("count").over(Window.partitionBy("_group")))
        .filter(col("size") > get_max_group_rows(rows.sparkSession))
        .orderBy(desc("count"), F.hash("_group", "_cut"), "_group", "_cut")
        .limit(_max_range_boundaries(rows))
        .groupBy("_group")
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )


def _with_range_index(rows: DataFrame, key: Column) -> DataFrame:
    """Add ``_range``, the number of ``_cuts`` at or below the row's key, using binary search.

    Each step is a separate projection. They compile into one loop that never copies the array.
    """
    rows = rows.withColumns({"_key": key, "_range": lit(0)})
    for power in reversed(range(_max_range_boundaries(rows).bit_length())):
        probe_index = f"_range + {1 << power}"
        step = expr(
            f"if(try_element_at(_cuts, {probe_index}) <= _key, {probe_index}, _range)"
        )
        rows = rows.withColumn("_range", step)
    return rows


def _with_last_position(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``_last``, the position of the last of a row's duplicates (counted in ``_copies``).

    An offset row is prepended to each range, holding the total row count of the preceding ranges.
    """
    range_sizes = rows.groupBy(*group, "_range").agg(F.sum("_copies").alias("_copies"))
    running_total = F.sum("_copies").over(Window.partitionBy(*group).orderBy("_range"))
    offsets = range_sizes.withColumns(
        {"_copies": running_total - col("_copies"), "_leads": lit(True)}
    )
    range_window = Window.partitionBy(*group, "_range").orderBy(desc("_leads"), *order)
    last_position = F.sum("_copies").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rows.unionByName(offsets, allowMissingColumns=True)
    return with_offsets.withColumn("_last", last_position).filter(
        col("_leads").isNull()
    )


def _explode_duplicates(rows: DataFrame) -> DataFrame:
    """Explode to one row per ``position`` up to ``_last``, splitting large counts across tasks."""
    chunk_size = get_max_group_rows(rows.sparkSession)
    first = col("_first")
    last = col("_last")
    chunk_starts = sequence(last - col("_copies") + 1, last, lit(chunk_size))
    chunks = repartition_for_expansion(
        rows.withColumn("_first", explode(chunk_starts)), ["_first"]
    )
    positions = sequence(first, least(first + chunk_size - 1, last))
    return chunks.withColumn("position", explode(positions))
