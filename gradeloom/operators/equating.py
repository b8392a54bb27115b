"""Equipercentile equating: map each test form's points to the scale of the most taken form.

The conversion table is computed on one row per distinct total, then joined to the candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif, struct, when

from gradeloom.functions.arithmetic import percentage
from gradeloom.functions.grades import points_to_grade
from gradeloom.model import CANDIDATE_KEY, EXAM_KEY, FORM_KEY
from gradeloom.operators.skew import lookup_join

_FORM_TOTAL_KEY = [*FORM_KEY, "points"]


def equate_forms(graded: DataFrame, exams: DataFrame) -> DataFrame:
    """Return the equated points and grade for each graded candidate with non-null points.

    ``base_form`` has the most candidates; ties are broken by name, ascending with nulls last.
    ``percentile`` is the percentage of a form's candidates with fewer points, ties counting half.
    ``equated_points`` is the lowest base form total whose cumulative percentage reaches that value,
    and ``equated_grade`` is its grade, using the maximum of the base form's last candidate.
    """
    # Form names are never empty, so the empty string is a safe sentinel for null in the join key.
    scored = graded.filter(col("points").isNotNull()).fillna({"form": ""})
    conversion = _equate_totals(_compute_cumulative_distributions(scored)).join(
        exams.select(*EXAM_KEY, "cut_pct"), EXAM_KEY, "left"
    )
    grade = points_to_grade(
        col("equated_points"), col("base.max_points"), col("cut_pct")
    )
    candidates = scored.select(*CANDIDATE_KEY, "form", "points")
    return lookup_join(
        candidates, conversion.withColumn("equated_grade", grade), _FORM_TOTAL_KEY
    ).select(
        *CANDIDATE_KEY,
        nullif("form", lit("")).alias("form"),
        nullif("base.form", lit("")).alias("base_form"),
        "points",
        percentage(col("halves_below"), 2 * col("n_form")).alias("percentile"),
        "equated_points",
        "equated_grade",
    )


def _compute_cumulative_distributions(scored: DataFrame) -> DataFrame:
    """Count the candidates ``at_or_below`` each total per form and add the exam's ``base`` form."""
    form_window = Window.partitionBy(*FORM_KEY)
    n = col("n")
    precedence = struct(
        -col("n_form"), col("form") == "", "form", "n_form", "max_points"
    )
    return (
        scored.groupBy(*_FORM_TOTAL_KEY)
        .agg(count("*").alias("n"), F.max(struct("row_no", "max_points")).alias("last"))
        .repartition(*EXAM_KEY)
        .withColumns(
            {
                "at_or_below": F.sum(n).over(form_window.orderBy("points")),
                "n_form": F.sum(n).over(form_window),
                "max_points": F.max("last").over(form_window)["max_points"],
            }
        )
        .withColumn("halves_below", 2 * col("at_or_below") - n)
        .withColumn("base", F.min(precedence).over(Window.partitionBy(*EXAM_KEY)))
    )


def _equate_totals(totals: DataFrame) -> DataFrame:
    """Add ``equated_points``, the lowest base form total at or above each row's equivalent rank."""
    is_base_form = col("form") == col("base.form")
    equivalent_rank = expr(
        "(cast(halves_below AS decimal(18)) * base.n_form - 1) div (2 * n_form) + 1"
    )
    rank = when(is_base_form, col("at_or_below")).otherwise(equivalent_rank)
    rank_desc_window = Window.partitionBy(*EXAM_KEY).orderBy(rank.desc())
    min_base_points = F.min(when(is_base_form, col("points"))).over(rank_desc_window)
    return totals.withColumn("equated_points", min_base_points)
