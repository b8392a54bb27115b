"""Reports for the exams in the ``attempts``, ``questions`` and ``responses`` tables.

Queries that produce files write to ``output``, which defaults to a new folder under the shared
folder.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gradeloom.jobs import matrices
from gradeloom.operators import grading, scores
from gradeloom.plans.result import result
from gradeloom.sources.warehouse import Warehouse
from gradeloom.workspace import new_unique_path


def score_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each exam's attempt-by-question score matrix as CSV and read it back."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_unique_path(spark, "matrices")
    records_df = matrices.write_score_matrices(
        warehouse.attempts, warehouse.items, warehouse.responses, output
    )
    return result(records_df, "exam_id row_no candidate_id outcome points item_points")


def section_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell whether each exam's report can have a unit section and a learning-goal section."""
    warehouse = Warehouse(spark, data_dir)
    item_totals_df = scores.compute_item_totals(warehouse.items, warehouse.responses)
    availability_df = scores.with_section_availability(
        warehouse.exams, warehouse.items, item_totals_df
    )
    return result(availability_df, "exam_id has_units has_goals")
