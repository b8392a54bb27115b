"""Grades, pass rates and what-if scenarios."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators import cohorts, equating, grading, normalise, scenarios
from gradeloom.plans.result import result
from gradeloom.sources.warehouse import Warehouse


def valid_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts that are not flagged as invalid."""
    attempts = normalise.filter_valid_attempts(Warehouse(spark, data_dir).attempts)
    return result(
        attempts, "exam_id row_no candidate_id form outcome points max_points"
    )


def graded_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each exam's graded candidates in alphabetical order."""
    warehouse = Warehouse(spark, data_dir)
    candidate_names = result(
        warehouse.graded, "exam_id candidate_id first_name last_name"
    )
    return grading.rank_by_name(candidate_names, sized_by=warehouse.attempts)


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each exam's graded candidates by their points."""
    warehouse = Warehouse(spark, data_dir)
    columns = "exam_id candidate_id first_name last_name points max_points"
    ranked = grading.rank_by_points(
        warehouse.graded.select(*columns.split()), sized_by=warehouse.attempts
    )
    return result(grading.with_pct(ranked), f"{columns} pct position")


def candidate_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's grade (1 to 10) and pass status using the exam's cut score."""
    grades = Warehouse(spark, data_dir).grades
    return result(
        grades, "exam_id candidate_id points max_points grade whole_grade passed"
    )


def pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exam's pass rate as a percentage."""
    rates = grading.pass_rates(Warehouse(spark, data_dir).grades)
    return result(rates, "exam_id n_candidates n_passed pass_pct")


def form_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare results across each exam's test forms to detect differences in difficulty."""
    return grading.form_results(Warehouse(spark, data_dir).grades)


def equate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equate each exam's forms to a common scale to adjust for differences in difficulty."""
    warehouse = Warehouse(spark, data_dir)
    return result(
        equating.equate_forms(warehouse.graded, warehouse.exams),
        "exam_id candidate_id form base_form points percentile equated_points equated_grade",
    )


def grade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each exam's candidates per whole grade."""
    warehouse = Warehouse(spark, data_dir)
    return grading.compute_grade_histogram(warehouse.grades, warehouse.exams)


def primary_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the test form that determines each exam's title and conversion table."""
    primary_forms = normalise.get_primary_forms(Warehouse(spark, data_dir).forms)
    return result(primary_forms, "exam_id form test_name max_points n_forms")


def grade_conversion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point range for each whole grade."""
    warehouse = Warehouse(spark, data_dir)
    return grading.build_conversion_table(
        grading.get_exam_scales(warehouse.forms, warehouse.exams)
    )


def exam_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each exam's form, maximum points, cut score, pass mark, guess rate and pass rate."""
    warehouse = Warehouse(spark, data_dir)
    scales = grading.get_exam_scales(warehouse.forms, warehouse.exams)
    return result(
        grading.summarise_exams(scales, warehouse.grades),
        "exam_id form test_name max_points cut_pct pass_points guess_pct pass_pct",
    )


def cut_score_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exam's pass rate and mean grade at cut scores 10 to 99, to help choose one."""
    warehouse = Warehouse(spark, data_dir)
    return scenarios.cut_score_sweep(warehouse.graded)


def invalid_attempt_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exam's pass rate with and without its invalid attempts."""
    warehouse = Warehouse(spark, data_dir)
    return scenarios.compute_invalid_attempt_impact(
        warehouse.attempts, warehouse.responses, warehouse.exams
    )


def regrade_without_hard_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute grades, excluding the items that nearly all candidates failed."""
    warehouse = Warehouse(spark, data_dir)
    return result(
        scenarios.regrade_without_hard_items(
            warehouse.grades, warehouse.items, warehouse.responses
        ),
        "exam_id candidate_id n_struck new_points new_max_points grade new_grade",
    )


def undecided_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failing candidates who could still pass once their remaining responses are marked."""
    warehouse = Warehouse(spark, data_dir)
    undecided = scenarios.undecided_candidates(
        warehouse.grades, warehouse.items, warehouse.responses
    )
    return result(
        undecided, "exam_id candidate_id n_waiting open_points grade best_grade"
    )


def pass_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pass rates across all exams by centre, subject and test, with subtotals."""
    return result(
        cohorts.pass_rate_rollup(Warehouse(spark, data_dir).grades),
        "depth centre subject test_name n_candidates n_passed pass_pct mean_grade",
    )


def grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate grade quantiles per subject."""
    return cohorts.compute_grade_quantiles(Warehouse(spark, data_dir).grades)


def candidate_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's first, last and best grade per test, and sittings needed to pass."""
    return cohorts.build_transcripts(Warehouse(spark, data_dir).grades)
