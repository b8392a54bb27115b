"""Tests that large groups are split across tasks and partitions and that query plans stay efficient."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
)

from gradeloom import workspace
from gradeloom.operators import ranking, scores
from gradeloom.operators.ranking import with_position
from gradeloom.operators.skew import lookup_join
from gradeloom.plans.statements import load_statements
from gradeloom.session import MAX_GROUP_ROWS_KEY, run_concurrently
from tests.support.catalogue import QUERIES
from tests.support.tables import assert_same_rows, collect_rows, run_sql

FILE_JOBS = "report_exports convert_uploads grade_exports review_roster load_exports export_changes"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering AQE partition size limits."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame where 90% of rows have key 0 and most of those are duplicates."""
    return spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id div 30, 0) AS key", "if(id % 7 = 0, id % 50, NULL) AS value"
    )


def test_lookup_join_uses_skew_join_between_aggregations(
    as_if_large, hot_rows, plan_of
):
    totals_df = hot_rows.groupBy("key").count()
    result_df = (
        lookup_join(hot_rows, totals_df, ["key"])
        .groupBy("key")
        .agg(F.sum("count"), F.sum("value"))
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_lookup_join_matches_keys_of_different_integer_types(spark):
    df = spark.sql("SELECT 7L AS key")
    lookup_df = spark.sql("SELECT 7 AS key, 'found' AS value")
    assert (
        lookup_join(df, lookup_df, ["key"]).count()
        == lookup_join(lookup_df, df, ["key"]).count()
        == 1
    )


def count_rows_per_key(df, *keys) -> list[int]:
    return [row["count"] for row in df.groupBy(*keys).count().collect()]


@pytest.fixture
def ranged_rows(monkeypatch):
    """Capture the distinct rows of large groups, with their ``_range``, for each ranking call."""
    captured = []
    original = ranking._with_last_position
    monkeypatch.setattr(
        ranking,
        "_with_last_position",
        lambda *args: captured.append(args[0]) or original(*args),
    )
    return captured


def test_ranking_spreads_skewed_group_across_partitions(
    as_if_large, configure, hot_rows
):
    configure(MAX_GROUP_ROWS_KEY, 500)
    ranked_df = with_position(hot_rows, ["key"], [col("value").isNull(), -col("value")])
    expected_position = row_number().over(
        Window.partitionBy("key").orderBy(desc_nulls_last("value"))
    )
    assert_same_rows(
        ranked_df, collect_rows(hot_rows.withColumn("position", expected_position))
    )
    assert max(count_rows_per_key(ranked_df, spark_partition_id())) < 8_000


@pytest.mark.parametrize("n_groups", [3, 150])
def test_ranking_bounds_range_size_and_works_without_exchange_reuse(
    spark, as_if_large, configure, ranged_rows, n_groups
):
    configure(MAX_GROUP_ROWS_KEY, 100)
    configure("spark.sql.exchange.reuse", False)
    df = spark.range(18_000, numPartitions=7).selectExpr(
        f"nullif(id % {n_groups}, 0) AS key",
        "if(id % 11 = 0, NULL, 'same start') AS name",
        "id",
    )
    expected_position = row_number().over(
        Window.partitionBy("key").orderBy("name", "id")
    )
    ranked_df = with_position(df, ["key"], ["name", "id"])
    assert_same_rows(
        ranked_df, collect_rows(df.withColumn("position", expected_position))
    )
    assert max(count_rows_per_key(*ranged_rows, "key", "_range")) < 2_000


@pytest.mark.parametrize(
    "name", ["candidate_scores", "graded_candidates", "answer_sheets"]
)
def test_ranking_is_lazy_and_splits_large_groups_into_ranges(
    spark, sample_dir, configure, ranged_rows, name
):
    configure(MAX_GROUP_ROWS_KEY, 32)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    ranked_df = QUERIES[name](spark, sample_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(name) == []
    assert_same_rows(ranked_df, run_sql(sample_dir, load_statements()[name]))
    group_cols = ["exam_id", "candidate_id"] if name == "answer_sheets" else ["exam_id"]
    assert (
        max(
            count_rows_per_key(
                ranged_rows[0].select(*group_cols, "_range").distinct(), *group_cols
            )
        )
        > 3
    )


def test_ranking_uses_single_window_without_large_groups(spark, sample_dir, plan_of):
    ranked_df = QUERIES["candidate_scores"](spark, sample_dir)
    ranked_df.collect()
    assert plan_of(ranked_df).partition("Initial Plan")[0].count("Window") == 1


def test_distinct_item_count_spans_multiple_bitmap_words(spark):
    items_df = spark.range(150).selectExpr(
        "1 AS exam_id", "string(id) AS item_id", "'U' AS unit", "2 AS max_points"
    )
    responses_df = spark.range(300).selectExpr(
        "1 AS exam_id",
        "string(id % 150) AS item_id",
        "'0' AS candidate_id",
        "1 AS points",
    )
    marked_df = responses_df.withColumn("marked", lit(True))
    (row,) = scores.compute_candidate_label_scores(
        items_df, marked_df, "unit"
    ).collect()
    assert (row.n_items, row.pct) == (150, 50.0)


def test_intermediate_tables_are_written_under_shared_root(spark):
    root = workspace.qualify_path(spark, workspace.get_shared_root(spark))
    for path in workspace.materialise(spark.range(3)).inputFiles():
        assert workspace.qualify_path(spark, path).startswith(root)


def test_shared_root_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_DIR", "spark.gradeloom.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        workspace.get_shared_root(spark)


def test_short_lived_scratch_deletes_only_paths_created_in_scope(spark):
    (outer_file,) = workspace.materialise(spark.range(1, numPartitions=1)).inputFiles()
    with workspace.short_lived_scratch():
        (scoped_file,) = workspace.materialise(
            spark.range(1, numPartitions=1)
        ).inputFiles()
        (concurrent_dir,) = run_concurrently(
            spark, lambda: workspace.create_scratch_folder(spark)
        )
    assert workspace.exists(spark, outer_file)
    assert not workspace.exists(spark, scoped_file) and not workspace.exists(
        spark, concurrent_dir
    )
