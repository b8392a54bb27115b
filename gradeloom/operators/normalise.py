"""Deduplicate the denormalised records in an export to one row per candidate, form and item.

``export_col`` names the column that identifies the export, which is normally the exam id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from gradeloom.export_format import INVALID_OUTCOME
from gradeloom.model import EXAM_KEY
from gradeloom.operators.skew import get_latest_records


def is_valid() -> Column:
    """Return a predicate for attempts not declared invalid. A null outcome counts as valid."""
    return ~col("outcome").eqNullSafe(INVALID_OUTCOME)


def filter_valid_attempts(attempts: DataFrame) -> DataFrame:
    """Return the attempts that were not declared invalid."""
    return attempts.filter(is_valid())


def filter_marked_responses(responses: DataFrame) -> DataFrame:
    """Return the responses whose marking is finished."""
    return responses.filter(col("marked"))


def candidates(attempts: DataFrame, export_col: str = "exam_id") -> DataFrame:
    """Return each candidate's latest attempt per exam as is, even if invalid or partly null."""
    return get_latest_records(attempts, [export_col, "candidate_id"], "row_no")


def forms(attempts: DataFrame, export_col: str = "exam_id") -> DataFrame:
    """Return each test form's attributes from its latest attempt. Null forms share one row."""
    key = [export_col, "form"]
    form_attributes = attempts.select(
        *key, "row_no", "test_name", "centre", "subject", "max_points"
    )
    return get_latest_records(form_attributes, key, "row_no")


def get_primary_forms(exam_forms: DataFrame) -> DataFrame:
    """Return the form that sets each exam's title and scale: the one with the lowest ``row_no``."""
    first_values = [
        min_by(name, "row_no").alias(name)
        for name in ("form", "test_name", "max_points")
    ]
    return exam_forms.groupBy(*EXAM_KEY).agg(*first_values, count("*").alias("n_forms"))


def items(observations: DataFrame, export_col: str = "exam_id") -> DataFrame:
    """Return the latest observation of each item, preferring those with a non-null maximum.

    An attempt that was not shown an item has only nulls for it, which must not overwrite its values.
    Nearly all observations of an item are identical, so they are deduplicated before one is chosen.
    """
    order_key = struct(col("max_points").isNotNull(), "row_no")
    deduplicated = observations.groupBy(*observations.drop("row_no").columns).agg(
        F.max("row_no").alias("row_no")
    )
    return get_latest_records(deduplicated, [export_col, "item_id"], order_key)
