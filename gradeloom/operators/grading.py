"""Per-candidate grades and per-exam aggregates.

A candidate's points are the exported total, never a sum of responses. The steps form a pipeline:
``graded_candidates`` feeds ``with_grades``, which feeds the summaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, explode

from gradeloom.functions import grades as scale
from gradeloom.functions.arithmetic import (
    nearest_whole,
    coalesce_zero,
    percentage,
    to_ticks,
)
from gradeloom.model import CANDIDATE_KEY, EXAM_KEY, FORM_KEY, ExamTables
from gradeloom.operators.normalise import filter_marked_responses, get_primary_forms
from gradeloom.operators.ranking import with_position
from gradeloom.operators.skew import lookup_join

NAME_ORDER = ["first_name", "last_name", "candidate_id"]


def graded_candidates(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the candidates with a marked response in any of their attempts at the exam."""
    marked_keys = filter_marked_responses(responses).select(*CANDIDATE_KEY).distinct()
    return candidates.join(marked_keys, CANDIDATE_KEY, "left_semi")


def with_mark_counts(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``graded_candidates`` with the ``count`` of their marked responses."""
    return candidates.join(
        filter_marked_responses(responses).groupBy(*CANDIDATE_KEY).count(),
        CANDIDATE_KEY,
    )


def with_pct(candidates: DataFrame) -> DataFrame:
    """Add ``pct``, the candidate's points as a percentage of their own maximum."""
    pct = percentage(to_ticks(col("points")), to_ticks(col("max_points")))
    return candidates.withColumn("pct", pct)


def with_grades(candidates: DataFrame, exams: DataFrame) -> DataFrame:
    """Add the exam's ``cut_pct`` and the resulting ``grade``, ``whole_grade`` and ``passed``."""
    return with_grades_at_cut(
        lookup_join(candidates, exams.select(*EXAM_KEY, "cut_pct"), EXAM_KEY, "left")
    )


def compute_exam_grades(tables: ExamTables) -> DataFrame:
    """Apply ``with_grades`` to the graded candidates in ``tables``."""
    return with_grades(
        graded_candidates(tables.candidates, tables.responses), tables.exams
    )


def with_grades_at_cut(df: DataFrame) -> DataFrame:
    """Add ``grade``, ``whole_grade`` and ``passed`` using each row's own ``cut_pct``."""
    grade = scale.points_to_grade(col("points"), col("max_points"), col("cut_pct"))
    return df.withColumn("grade", grade).withColumns(
        {
            "whole_grade": nearest_whole(col("grade")),
            "passed": scale.is_passing_grade(col("grade")),
        }
    )


def rank_by_name(candidates: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Add each candidate's alphabetical ``position`` in the exam. See ``with_position``."""
    return with_position(candidates, EXAM_KEY, NAME_ORDER, sized_by)


def rank_by_points(
    candidates: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add each candidate's ``position`` in the exam by points descending. See ``with_position``."""
    return with_position(candidates, EXAM_KEY, points_desc_order(), sized_by)


def points_desc_order() -> list[Column]:
    """Return the score list sort keys: points (not percentage) descending, nulls last, then id."""
    return [col("points").isNull(), -col("points"), col("candidate_id")]


def pass_rate_aggregates() -> list[Column]:
    """Return aggregates ``n_candidates``, ``n_passed`` and ``pass_pct``, ignoring null grades."""
    n_candidates = count("passed")
    n_passed = count_if("passed")
    return [
        n_candidates.alias("n_candidates"),
        n_passed.alias("n_passed"),
        percentage(n_passed, n_candidates).alias("pass_pct"),
    ]


def pass_rates(grades: DataFrame) -> DataFrame:
    """Compute ``pass_rate_aggregates`` per exam, plus ``n_graded``, which includes null grades."""
    return grades.groupBy(*EXAM_KEY).agg(
        count("*").alias("n_graded"), *pass_rate_aggregates()
    )


def form_results(grades: DataFrame) -> DataFrame:
    """Compute ``pass_rate_aggregates`` and ``mean_grade`` per exam and test form."""
    return grades.groupBy(*FORM_KEY).agg(
        *pass_rate_aggregates(), avg("grade").alias("mean_grade")
    )


def compute_grade_histogram(grades: DataFrame, exams: DataFrame) -> DataFrame:
    """Return the candidate count ``n`` for all ten whole grades of each exam with a cut score."""
    counts = grades.groupBy(*EXAM_KEY, "whole_grade").agg(count("*").alias("n"))
    bins = _explode_whole_grades(exams).select(*EXAM_KEY, "whole_grade")
    return bins.join(counts, [*EXAM_KEY, "whole_grade"], "left").withColumn(
        "n", coalesce_zero("n")
    )


def get_exam_scales(forms: DataFrame, exams: DataFrame) -> DataFrame:
    """Return each exam's primary form with the exam's ``cut_pct``."""
    return get_primary_forms(forms).join(
        exams.select(*EXAM_KEY, "cut_pct"), EXAM_KEY, "left"
    )


def build_conversion_table(scales: DataFrame) -> DataFrame:
    """Return the points range per whole grade for scales with a cut score and positive maximum."""
    points_from, points_to = scale.grade_range(
        col("whole_grade"), col("max_points"), col("cut_pct")
    )
    return _explode_whole_grades(scales.filter(col("max_points") > 0)).select(
        *EXAM_KEY,
        "whole_grade",
        points_from.alias("points_from"),
        points_to.alias("points_to")
    )


def summarise_exams(scales: DataFrame, grades: DataFrame) -> DataFrame:
    """Add ``pass_points``, ``guess_pct`` and ``pass_rates`` to the ``get_exam_scales`` output."""
    metrics = {
        "pass_points": scale.pass_points(col("max_points"), col("cut_pct")),
        "guess_pct": scale.guess_pct(col("cut_pct")),
    }
    return scales.withColumns(metrics).join(pass_rates(grades), EXAM_KEY, "left")


def _explode_whole_grades(exams: DataFrame) -> DataFrame:
    exams_with_cut = exams.filter(col("cut_pct").isNotNull())
    return exams_with_cut.withColumn("whole_grade", explode(scale.whole_grades()))
