"""Audits, test statistics and item bank history."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators import audits, item_bank, similarity
from gradeloom.plans.result import result
from gradeloom.sources.warehouse import Warehouse


def total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts whose exported total differs from the sum of their item points."""
    warehouse = Warehouse(spark, data_dir)
    return result(
        audits.find_total_mismatches(warehouse.attempts, warehouse.responses),
        "exam_id row_no candidate_id points item_points difference n_responses",
    )


def enemy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exams with mutually exclusive (enemy) item pairs and count attempts shown both items."""
    warehouse = Warehouse(spark, data_dir)
    return audits.find_enemy_conflicts(
        warehouse.enemy_pairs, warehouse.items, warehouse.responses
    )


def similar_answer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate pairs with nearly identical wrong answers, which may indicate copying."""
    warehouse = Warehouse(spark, data_dir)
    return similarity.similar_answer_sheets(warehouse.items, warehouse.responses)


def item_bank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track item difficulty over time and flag shifts that suggest a leak or a new answer key."""
    warehouse = Warehouse(spark, data_dir)
    history_df = item_bank.compute_item_history(
        warehouse.items, warehouse.responses, warehouse.exams
    )
    return result(
        history_df, "item_id exam_id held_on n pct earlier_n earlier_pct shifted"
    )


def display_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time candidates spend on each item, for planning exam length."""
    return item_bank.compute_display_time_quantiles(
        Warehouse(spark, data_dir).responses
    )


def item_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct candidates per item, yearly and overall, to retire overexposed items."""
    return item_bank.compute_item_exposure(Warehouse(spark, data_dir).responses)


def linked_exam_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exams that are connected by shared items and therefore have comparable results."""
    return item_bank.find_linked_exam_groups(Warehouse(spark, data_dir).items)
