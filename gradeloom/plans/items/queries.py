"""Scores and distributions per question, unit, learning goal and choice."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators import normalise, scores
from gradeloom.plans.result import result
from gradeloom.sources.warehouse import Warehouse


def marked_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that have been marked."""
    marked_df = normalise.filter_marked_responses(Warehouse(spark, data_dir).responses)
    return result(marked_df, "exam_id row_no candidate_id item_id response points")


def item_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response with its item metadata."""
    warehouse = Warehouse(spark, data_dir)
    return result(
        scores.join_item_responses(warehouse.items, warehouse.responses),
        "exam_id row_no candidate_id item_id points marked "
        "item_name item_type unit learning_goal max_points",
    )


def answer_sheets(
    spark: SparkSession, data_dir: str, candidate_id: str | None = None
) -> DataFrame:
    """List marked responses with their answer key and points, optionally for one candidate."""
    warehouse = Warehouse(spark, data_dir)
    return result(
        scores.answer_sheets(warehouse.items, warehouse.responses, candidate_id),
        "exam_id candidate_id position row_no item_id item_name response answer_key "
        "points max_points",
    )


def item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each exam's questions from easiest to hardest."""
    warehouse = Warehouse(spark, data_dir)
    ranked_df = scores.item_scores(warehouse.items, warehouse.responses)
    return result(ranked_df, "exam_id item_id item_name max_points pct position")


def item_type_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each exam's item types by the percentage of points earned."""
    warehouse = Warehouse(spark, data_dir)
    return scores.compute_label_scores(
        warehouse.items, warehouse.responses, "item_type"
    )


def unit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each exam's teaching units; questions without a unit form their own group."""
    warehouse = Warehouse(spark, data_dir)
    return scores.compute_label_scores(warehouse.items, warehouse.responses, "unit")


def goal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each exam's learning goals; questions without a goal are excluded."""
    warehouse = Warehouse(spark, data_dir)
    goal_items_df = scores.filter_labelled_items(warehouse.items, "learning_goal")
    return scores.compute_label_scores(
        goal_items_df, warehouse.responses, "learning_goal"
    )


def candidate_unit_scores(
    spark: SparkSession, data_dir: str, candidate_id: str | None = None
) -> DataFrame:
    """Rank teaching units per exam and candidate, optionally for one candidate."""
    warehouse = Warehouse(spark, data_dir)
    return scores.compute_candidate_label_scores(
        warehouse.items, warehouse.responses, "unit", candidate_id
    )


def candidate_goal_scores(
    spark: SparkSession, data_dir: str, candidate_id: str | None = None
) -> DataFrame:
    """Rank learning goals per exam and candidate, optionally for one candidate."""
    warehouse = Warehouse(spark, data_dir)
    goal_items_df = scores.filter_labelled_items(warehouse.items, "learning_goal")
    return scores.compute_candidate_label_scores(
        goal_items_df, warehouse.responses, "learning_goal", candidate_id
    )


def weakest_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each candidate's three weakest learning goals across exams, for remedial teaching."""
    warehouse = Warehouse(spark, data_dir)
    weakest_df = scores.find_weakest_goals(warehouse.items, warehouse.responses)
    return result(
        weakest_df, "candidate_id position learning_goal n_exams n_responses pct"
    )


def distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teaching units that each exam covers."""
    return scores.get_distinct_units(Warehouse(spark, data_dir).items)
