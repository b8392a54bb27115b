"""Skew-resistant join, deduplication and repartitioning helpers.

A single exam, candidate or duplicated row may account for a large share of a table, so no operator
may send all rows of a hot key to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number

from gradeloom.session import get_max_group_rows, shuffle_partitions, get_task_rows
from gradeloom.workspace import materialise, estimate_source_bytes

# Approximate size of one response row in Parquet.
_BYTES_PER_ROW = 8
_MAX_TASKS = 1 << 15


def get_latest_records(
    df: DataFrame, key: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the highest ``version`` per key, including nulls.

    Rows that tie must be exact duplicates. Partial aggregation reduces rows before the shuffle,
    and unused columns are pruned from the scan.
    """
    aggregates = [
        max_by(name, version).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*aggregates)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how="inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise AQE splits skewed partitions,
    but only if no operator before or after the join shares its partitioning. Adding a hash of the
    key to the join key guarantees that. Both sides cast the key to the same type before hashing.
    """
    dtypes = dict(df.dtypes)
    hash_expr = "hash({}) AS _route".format(
        ", ".join(f"try_cast(`{k}` AS {dtypes[k]})" for k in key)
    )
    joined = df.selectExpr("*", hash_expr).join(
        lookup_df.selectExpr("*", hash_expr), ["_route", *key], how
    )
    return joined.drop("_route")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to use all cores. Larger scans are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def repartition_for_expansion(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` across all shuffle partitions before a step that multiplies rows.

    AQE would otherwise coalesce the small input into only a few partitions.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *key)


def repartition_by_size(
    df: DataFrame, key: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Like ``repartition_for_expansion``, but scale the partition count to limit rows per task.

    Use before steps that sort or buffer a whole partition. ``n_rows`` is the number of rows the
    step will process; by default it is estimated from the size of the source tables.
    """
    spark = df.sparkSession
    n_rows = estimate_source_bytes(df) // _BYTES_PER_ROW if n_rows is None else n_rows
    n_tasks = min(-(-n_rows // get_task_rows(spark)), _MAX_TASKS)
    return df.repartition(max(shuffle_partitions(spark), n_tasks), *key)


def deduplicate_by_size(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return distinct rows, applying ``repartition_by_size`` first unless they fit in one task."""
    fits_in_one_task = estimate_source_bytes(df) // _BYTES_PER_ROW <= get_task_rows(
        df.sparkSession
    )
    return (df if fits_in_one_task else repartition_by_size(df, key)).distinct()


def split_by_group_size(
    df: DataFrame, group_key: Sequence[str], group_sizes: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    Args:
        df: the rows to split. The ``group_key`` columns must not be null.
        group_key: the grouping columns.
        group_sizes: the row ``count`` of each group, or an upper bound.
    """
    hot_keys = group_sizes.filter(
        col("count") > get_max_group_rows(df.sparkSession)
    ).select(*group_key)
    if hot_keys.isEmpty():
        return df, None
    hot_keys = materialise(hot_keys)
    return lookup_join(df, hot_keys, group_key, "left_anti"), lookup_join(
        df, hot_keys, group_key, "left_semi"
    )


def row_number_within(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return 1-based row numbers. Use only for inherently small groups, such as an exam's items."""
    return (
        row_number()
        .over(Window.partitionBy(*partition_by).orderBy(*order_by))
        .cast("long")
    )
