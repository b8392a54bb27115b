"""Results aggregated across exams. ``grades`` is the output of ``grading.with_grades``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping,
    max_by,
    min_by,
    struct,
    when,
)

from gradeloom.functions.arithmetic import approx_quantiles
from gradeloom.operators.grading import pass_rate_aggregates
from gradeloom.operators.normalise import filter_valid_attempts
from gradeloom.operators.skew import lookup_join

_ROLLUP_LEVELS = ("centre", "subject", "test_name")


def pass_rate_rollup(grades: DataFrame) -> DataFrame:
    """Roll up pass rates by centre, subject and test, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null value.
    """
    depth = sum(1 - grouping(level) for level in _ROLLUP_LEVELS)
    return (
        _filter_graded(grades)
        .rollup(*_ROLLUP_LEVELS)
        .agg(
            depth.alias("depth"),
            *pass_rate_aggregates(),
            avg("grade").alias("mean_grade")
        )
    )


def compute_grade_quantiles(grades: DataFrame) -> DataFrame:
    """Return the grade count and approximate 10th, 50th and 90th percentiles per subject."""
    return (
        _filter_graded(grades)
        .groupBy("subject")
        .agg(count("*").alias("n"), *approx_quantiles("grade", (10, 50, 90)))
    )


def build_transcripts(grades: DataFrame) -> DataFrame:
    """Summarise each candidate's valid sittings per test, in submission order.

    Sittings up to the first pass are counted without sorting, so a group can be of any size.
    """
    transcript_key = ["candidate_id", "test_name"]
    sittings = (
        filter_valid_attempts(_filter_graded(grades))
        .filter(col("test_name").isNotNull())
        .select(*transcript_key, "submitted_at", "exam_id", "grade", "passed")
    )
    order_key = struct("submitted_at", "exam_id")
    first_pass = F.min(when(col("passed"), order_key)).alias("first_pass")
    up_to_first_pass = when(order_key <= col("first_pass"), 1)
    return (
        lookup_join(
            sittings, sittings.groupBy(*transcript_key).agg(first_pass), transcript_key
        )
        .groupBy(*transcript_key)
        .agg(
            count("*").alias("n_sittings"),
            min_by("grade", order_key).alias("first_grade"),
            max_by("grade", order_key).alias("last_grade"),
            F.max("grade").alias("best_grade"),
            F.sum(up_to_first_pass).alias("sittings_to_pass"),
        )
    )


def _filter_graded(grades: DataFrame) -> DataFrame:
    return grades.filter(col("grade").isNotNull())
