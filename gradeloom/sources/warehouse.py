"""Raw and typed access to a folder of Parquet tables.

The raw tables hold exports that were split into rows but not cleaned: points are still strings,
and an empty cell may be ``''`` or null.
"""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradeloom.functions import cells
from gradeloom.model import EXAM_KEY, ExamTables
from gradeloom.operators import grading, normalise
from gradeloom.operators.skew import repartition_small_scan

RAW_SCHEMAS = {
    "uploads": (
        "upload_id bigint, exam_id bigint, uploaded_at timestamp, file_name string, "
        "csv_bytes binary, cut_text string, sections array<string>, output_format string"
    ),
    "exams": "exam_id bigint, held_on date, cut_pct double",
    "attempts": (
        "exam_id bigint, row_no bigint, candidate_id string, first_name string, last_name string, "
        "gender string, keycode string, points string, max_points string, outcome string, "
        "form string, test_name string, centre string, subject string, submitted_at timestamp"
    ),
    "questions": (
        "exam_id bigint, item_id string, item_pos int, item_name string, max_points string, "
        "answer_key string, item_type string, score_type string, learning_goal string, "
        "unit string, keywords string"
    ),
    "responses": (
        "exam_id bigint, row_no bigint, candidate_id string, item_id string, points string, "
        "response string, display_time int, presented_order int, marked string, "
        "submitted_at timestamp"
    ),
    "enemy_pairs": "item_id string, enemy_id string",
}

MAX_FILES_PER_BATCH = 4_096

_ID_COLUMNS = ("candidate_id", "item_id")
_FIELD_PARSERS = {
    "points": cells.number,
    "max_points": cells.number,
    "marked": cells.is_marked,
    "cut_pct": cells.usable_cut,
}


def parse_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Parse raw exams, attempts, questions or responses (batch or streaming) into typed columns.

    ID columns are left unchanged; in all other string columns, empty values become null.
    """
    parsers = {
        name: _FIELD_PARSERS.get(name, cells.text)
        for name, dtype in raw_df.dtypes
        if name in _FIELD_PARSERS or (dtype == "string" and name not in _ID_COLUMNS)
    }
    return raw_df.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )


class Warehouse:
    """The tables under ``folder``, each a Parquet file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        """Return the path of a raw table."""
        return f"{self.folder}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """Read a raw table without parsing its values."""
        return self.spark.read.schema(RAW_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, *columns: str) -> DataFrame:
        """Stream ``columns`` from a raw table as files are added. The table must be a folder."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        return (
            reader.schema(RAW_SCHEMAS[table]).parquet(self.path(table)).select(*columns)
        )

    @cached_property
    def uploads(self) -> DataFrame:
        """Uploaded files, repartitioned across all cores as each row is expensive to process."""
        return repartition_small_scan(self.raw("uploads"))

    @cached_property
    def exams(self) -> DataFrame:
        """Each exam's date and cut score; a cut score that yields no grading scale is null."""
        return parse_raw_columns(self.raw("exams"))

    @cached_property
    def attempts(self) -> DataFrame:
        """One row per export record."""
        return parse_raw_columns(self.raw("attempts"))

    @cached_property
    def items(self) -> DataFrame:
        """One row per exam and question."""
        return parse_raw_columns(self.raw("questions"))

    @cached_property
    def responses(self) -> DataFrame:
        """One row per attempt and item."""
        return parse_raw_columns(self.raw("responses"))

    @cached_property
    def enemy_pairs(self) -> DataFrame:
        """Pairs of items that should not appear in the same exam."""
        return self.raw("enemy_pairs")

    @cached_property
    def candidates(self) -> DataFrame:
        """The latest attempt per exam and candidate."""
        return normalise.candidates(self.attempts)

    @cached_property
    def forms(self) -> DataFrame:
        """Each exam's test forms."""
        return normalise.forms(self.attempts)

    @cached_property
    def graded(self) -> DataFrame:
        """Candidates with marked responses."""
        return grading.graded_candidates(self.candidates, self.responses)

    @cached_property
    def grades(self) -> DataFrame:
        """Graded candidates with grades computed from their exam's cut score."""
        return grading.with_grades(self.graded, self.exams)

    def tables(self) -> ExamTables:
        """Return the normalised tables, taking the list of exams from the ``exams`` table."""
        return ExamTables(
            self.exams, self.candidates, self.forms, self.items, self.responses
        )

    def exams_in(self, *tables: str) -> DataFrame:
        """Return the distinct exams in any of the raw ``tables``, with their cut score if set."""
        exam_ids = reduce(
            DataFrame.union, [self.raw(table).select(*EXAM_KEY) for table in tables]
        )
        return exam_ids.distinct().join(
            self.exams.select(*EXAM_KEY, "cut_pct"), EXAM_KEY, "left"
        )
