"""Schemas and keys of the normalised tables used by every analysis.

Every table includes ``exam_id``, so one job can process any number of exams. The id is opaque: it
can be an exam number, a file name or a content hash.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

EXAM_KEY = ["exam_id"]
ITEM_KEY = ["exam_id", "item_id"]
FORM_KEY = ["exam_id", "form"]
ATTEMPT_KEY = ["exam_id", "row_no"]
CANDIDATE_KEY = ["exam_id", "candidate_id"]
RESPONSE_KEY = ["exam_id", "row_no", "item_id"]

# Store points as decimals so that sums do not depend on partitioning.
POINTS_TYPE = "decimal(13,4)"

# DDL schema of each table, excluding the leading exam_id column.
COLUMNS = {
    "candidates": (
        "candidate_id string, row_no bigint, first_name string, last_name string, gender string, "
        f"keycode string, points {POINTS_TYPE}, max_points {POINTS_TYPE}, outcome string, form string, "
        "test_name string, centre string, subject string"
    ),
    "forms": (
        "form string, row_no bigint, test_name string, centre string, subject string, "
        f"max_points {POINTS_TYPE}"
    ),
    "items": (
        f"item_id string, item_pos int, item_name string, max_points {POINTS_TYPE}, answer_key string, "
        "item_type string, score_type string, learning_goal string, unit string, keywords string"
    ),
    "responses": (
        f"row_no bigint, item_id string, candidate_id string, points {POINTS_TYPE}, response string, "
        "display_time double, presented_order int, marked boolean"
    ),
}


@dataclass(frozen=True)
class ExamTables:
    """The normalised tables for a set of exams.

    Attributes:
        exams: one row per exam, with its ``cut_pct`` (null if it has no cut score).
        candidates: the latest attempt per candidate and exam.
        forms: the latest record for each test form.
        items: one row per exam and item.
        responses: one row per attempt and item.
    """

    exams: DataFrame
    candidates: DataFrame
    forms: DataFrame
    items: DataFrame
    responses: DataFrame
