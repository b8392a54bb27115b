"""What-if analyses of grades: other cut scores, excluded attempts or items, completed marking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    when,
)

from gradeloom.functions.arithmetic import coalesce_zero, percentage
from gradeloom.functions.grades import is_passing_grade, points_to_grade
from gradeloom.model import ATTEMPT_KEY, CANDIDATE_KEY, EXAM_KEY, ITEM_KEY, RESPONSE_KEY
from gradeloom.operators import grading, normalise
from gradeloom.operators.packing import UNPACKED_ATTEMPT, n_packed, pack, unpack
from gradeloom.operators.skew import repartition_for_expansion, lookup_join
from gradeloom.workspace import materialise


def cut_score_sweep(
    graded: DataFrame, cut_pcts: Sequence[int] = range(10, 100)
) -> DataFrame:
    """Compute each exam's pass rate and mean grade at every cut score in ``cut_pcts``.

    Candidates with equal points and maximum are pre-aggregated and graded once per cut score.
    """
    count = col("count")
    points = col("points")
    max_points = col("max_points")
    score_counts = (
        graded.filter(points.isNotNull() & (max_points > 0))
        .select(*EXAM_KEY, points.cast("double"), max_points.cast("double"))
        .groupBy(*EXAM_KEY, "points", "max_points")
        .count()
    )
    exploded_cuts = explode(lit(list(cut_pcts)))
    results = repartition_for_expansion(score_counts, [*EXAM_KEY, "points"]).withColumn(
        "cut_pct", exploded_cuts
    )
    n_candidates = F.sum(count)
    n_passed = F.sum(count * col("passed").cast("int"))
    return (
        grading.with_grades_at_cut(results)
        .groupBy(*EXAM_KEY, "cut_pct")
        .agg(
            n_candidates.alias("n_candidates"),
            n_passed.alias("n_passed"),
            percentage(n_passed, n_candidates).alias("pass_pct"),
            (F.sum(count * col("grade")) / n_candidates).alias("mean_grade"),
        )
    )


def compute_invalid_attempt_impact(
    attempts: DataFrame, responses: DataFrame, exams: DataFrame
) -> DataFrame:
    """Compute the pass rate with and without invalid attempts, for the exams that have any.

    Excluding an attempt also excludes its responses and falls back to the latest valid attempt.
    """
    is_valid = normalise.is_valid()
    invalid_attempts = (
        attempts.filter(~is_valid).select(*ATTEMPT_KEY, "outcome").distinct()
    )
    marked_candidates = (
        normalise.filter_marked_responses(responses)
        .select(*ATTEMPT_KEY, "candidate_id")
        .distinct()
        .join(invalid_attempts, ATTEMPT_KEY, "left")
        .groupBy(*CANDIDATE_KEY)
        .agg(bool_or(is_valid).alias("has_valid_mark"))
    )
    results = (
        grading.with_grades(attempts, exams)
        .groupBy(*CANDIDATE_KEY)
        .agg(
            max_by("passed", "row_no").alias("with"),
            max_by("passed", when(is_valid, col("row_no"))).alias("without"),
        )
        .join(marked_candidates, CANDIDATE_KEY)
        .withColumn("without", when(col("has_valid_mark"), col("without")))
    )
    aggregates = []
    for scenario in ("with", "without"):
        n = F.count(scenario)
        aggregates += [
            n.alias(f"n_{scenario}"),
            percentage(count_if(scenario), n).alias(f"pass_pct_{scenario}"),
        ]
    return (
        invalid_attempts.groupBy(*EXAM_KEY)
        .agg(F.count("*").alias("n_invalid"))
        .join(results.groupBy(*EXAM_KEY).agg(*aggregates), EXAM_KEY, "left")
        .fillna(0, ["n_with", "n_without"])
    )


def regrade_without_hard_items(
    grades: DataFrame, items: DataFrame, responses: DataFrame, threshold_pct: int = 20
) -> DataFrame:
    """Return each candidate's grade alongside their points, maximum and grade without hard items.

    An item is excluded if its deduplicated marked responses earn less than ``threshold_pct``
    percent. It is then subtracted from the total and the maximum of each attempt that included it.
    """
    packed = materialise(
        pack(
            normalise.filter_marked_responses(responses).select(*RESPONSE_KEY, "points")
        )
    )
    totals = packed.groupBy(*ITEM_KEY).agg(
        F.sum(n_packed()).alias("n"),
        F.sum(n_packed() * coalesce_zero("points")).alias("earned"),
    )
    hard_items = (
        items.filter(col("max_points") > 0)
        .join(totals, ITEM_KEY)
        .filter(100 * col("earned") < threshold_pct * col("n") * col("max_points"))
    )
    deductions = (
        unpack(
            lookup_join(packed, hard_items.select(*ITEM_KEY, "max_points"), ITEM_KEY)
        )
        .groupBy(*UNPACKED_ATTEMPT)
        .agg(
            F.count("*").alias("n_struck"),
            F.sum("points").alias("lost_points"),
            F.sum("max_points").alias("lost_max_points"),
        )
    )
    new_points = col("points") - coalesce_zero("lost_points")
    new_max_points = col("max_points") - coalesce_zero("lost_max_points")
    return grades.join(deductions, ATTEMPT_KEY, "left").select(
        *CANDIDATE_KEY,
        coalesce_zero("n_struck").alias("n_struck"),
        new_points.alias("new_points"),
        new_max_points.alias("new_max_points"),
        "grade",
        points_to_grade(new_points, new_max_points, col("cut_pct")).alias("new_grade"),
    )


def undecided_candidates(
    grades: DataFrame, items: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return failing candidates who would pass if all their unmarked responses earned full points.

    These results should be withheld and their responses marked first. Only deduplicated responses
    from the attempt in ``grades`` count. Points already awarded to an unmarked response are assumed
    to be included in the total.
    """
    unmarked = responses.filter(~col("marked") & col("response").isNotNull())
    remaining_points = greatest(col("max_points") - coalesce_zero("points"), lit(0))
    pending = (
        lookup_join(
            unmarked.select(*RESPONSE_KEY, "points").distinct(), items, ITEM_KEY
        )
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.count("*").alias("n_waiting"),
            F.sum(remaining_points).alias("open_points"),
        )
    )
    best_grade = points_to_grade(
        col("points") + col("open_points"), col("max_points"), col("cut_pct")
    )
    return (
        grades.filter(~col("passed"))
        .join(pending, ATTEMPT_KEY)
        .select(
            *CANDIDATE_KEY,
            "n_waiting",
            "open_points",
            "grade",
            best_grade.alias("best_grade"),
        )
        .filter(is_passing_grade(col("best_grade")))
    )
