"""Generate CSV lists for the exam office from uploads. A list is smaller than its source file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat, lit, max_by

from gradeloom.export_format import ATTEMPT_HEADERS
from gradeloom.functions import markdown as md
from gradeloom.functions.csv_text import join_cells
from gradeloom.jobs import intake
from gradeloom.model import ATTEMPT_KEY, CANDIDATE_KEY, EXAM_KEY
from gradeloom.operators import grading
from gradeloom.operators.normalise import filter_valid_attempts
from gradeloom.operators.skew import row_number_within
from gradeloom.operators.uploads import UPLOAD_ORDER, get_latest_uploads
from gradeloom.session import run_concurrently
from gradeloom.sources import exports
from gradeloom.sources.files import partition_file_path, replace_files
from gradeloom.workspace import materialise

_ROSTER_FIELDS = ("first_name", "last_name", "keycode")
_ROSTER_HEADERS = {name: ATTEMPT_HEADERS[name] for name in _ROSTER_FIELDS} | {
    "email": "Email"
}
_LAST_RECORD_FIELDS = ("first_name", "last_name", "points", "max_points")
_GRADE_COLUMNS = (
    "candidate_id",
    *_LAST_RECORD_FIELDS,
    "cut_pct",
    "grade",
    "whole_grade",
    "passed",
    "position",
)


def write_rosters(uploads: DataFrame, output_dir: str, mail_domain: str) -> DataFrame:
    """Write ``exam_id=<id>/roster.csv`` for planning review sessions, and return its rows.

    A roster lists every valid attempt in the exam's latest valid upload, in file order.
    Only the five columns that the roster is built from are required in the upload.
    """
    email = concat("candidate_id", lit(f"@{mail_domain}")).alias("email")
    required_fields = [*_ROSTER_FIELDS, "outcome", "candidate_id"]
    scanned_uploads, records = intake.scan_attempts(
        intake.validate_uploads(uploads, required_fields), required_fields
    )
    exams = _select_latest_valid_uploads(scanned_uploads, output_dir)
    attempts = filter_valid_attempts(records).join(exams, "upload_id", "semi")
    roster = attempts.select(*ATTEMPT_KEY, *_ROSTER_FIELDS, email)
    _write_lists(
        scanned_uploads,
        _render_csv_lists(exams, roster, _ROSTER_HEADERS, "row_no"),
        output_dir,
        "roster",
    )
    return roster


def write_grade_lists(
    uploads: DataFrame, output_dir: str, cut_pct: float | None = None
) -> DataFrame:
    """Write ``exam_id=<id>/grades.csv``, sorted by points descending, and return its rows.

    Each exam is graded from its latest valid upload. ``cut_pct`` overrides the upload's cut score.
    """
    position = row_number_within(EXAM_KEY, grading.points_desc_order())
    validated = intake.override_cut_pct(intake.validate_uploads(uploads), cut_pct)
    fields = ["candidate_id", *_LAST_RECORD_FIELDS]
    scanned_uploads, records = intake.scan_attempts(
        validated, fields, has_marks=exports.has_marks()
    )
    exams = _select_latest_valid_uploads(scanned_uploads, output_dir)
    graded_candidates = (
        records.join(exams.drop(*EXAM_KEY), "upload_id")
        .groupBy("upload_id", *CANDIDATE_KEY, "cut_pct")
        .agg(
            bool_or("has_marks").alias("is_graded"),
            *(max_by(name, "row_no").alias(name) for name in _LAST_RECORD_FIELDS),
        )
        .filter("is_graded")
    )
    grades = grading.with_grades_at_cut(graded_candidates).withColumn(
        "position", position
    )
    grades = materialise(grades.select(*EXAM_KEY, *_GRADE_COLUMNS))
    headers = {name: name for name in _GRADE_COLUMNS}
    _write_lists(
        scanned_uploads,
        _render_csv_lists(exams, grades, headers, "position"),
        output_dir,
        "grades",
    )
    return grades


def _select_latest_valid_uploads(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine invalid uploads and return the latest valid upload for each exam."""
    valid_uploads = uploads.filter(exports.is_valid_upload()).select(
        *EXAM_KEY, *UPLOAD_ORDER, "cut_pct"
    )
    exams, _ = run_concurrently(
        uploads.sparkSession,
        lambda: materialise(get_latest_uploads(valid_uploads, EXAM_KEY)),
        lambda: intake.quarantine(uploads, output_dir),
    )
    return exams


def _render_csv_lists(
    exams: DataFrame, rows: DataFrame, headers: Mapping[str, str], order_by: str
) -> DataFrame:
    """Render each exam's list as CSV ``content``. An exam with no rows gets only the header."""
    records = md.join_in_order(join_cells(*headers), order_by).alias("records")
    lists = exams.select(*EXAM_KEY).join(
        rows.groupBy(*EXAM_KEY).agg(records), EXAM_KEY, "left"
    )
    return lists.withColumn(
        "content", md.lines(",".join(headers.values()), col("records"), "")
    )


def _write_lists(
    uploads: DataFrame, lists: DataFrame, output_dir: str, list_name: str
) -> None:
    """Write the lists. An exam with only invalid ``uploads`` gets none; its old one is cleared."""
    owner_column = {"owner": col("exam_id")}
    lists = lists.withColumns(
        {**owner_column, "path": partition_file_path("exam_id", f"{list_name}.csv")}
    )
    replace_files(lists, uploads.withColumns(owner_column), output_dir, list_name)
