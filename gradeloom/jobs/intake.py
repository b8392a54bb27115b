"""Ingestion steps shared by all upload jobs: quarantine invalid files and parse valid ones.

A job scans the files once. That scan materialises each file's verdict with either its bytes,
if it is rejected, or the fields that the job needs. The bytes of a valid file are never cached,
stored or shuffled, and a file that changes during the job cannot be read in two versions.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from gradeloom.functions.cells import typed_cut
from gradeloom.functions.encodings import transcode_to_utf8
from gradeloom.model import ExamTables
from gradeloom.operators import normalise
from gradeloom.operators.skew import lookup_join
from gradeloom.operators.uploads import with_digest
from gradeloom.sources import exports
from gradeloom.sources.files import folder_of, replace_files
from gradeloom.workspace import materialise

EXPORT_FILE = "export.csv"

_REJECTION_COLUMNS = ("upload_id", "file_name", "verdict", "n_missing", "first_missing")
# Parsed in place of an invalid file: a header with no records.
_INVALID_FILE_PLACEHOLDER = b"unsound"


def transcode_uploads(uploads: DataFrame, encoding: str | None) -> DataFrame:
    """Transcode non-UTF-8 files from ``encoding``, if it is given and can decode them."""
    if encoding is None:
        return uploads
    return uploads.withColumn(
        "csv_bytes", transcode_to_utf8(col("csv_bytes"), encoding)
    )


def validate_uploads(
    uploads: DataFrame, required_fields: Iterable[str] | None = None
) -> DataFrame:
    """Run ``exports.check`` and add each file's ``digest`` and user-entered ``cut_pct``."""
    validated = with_digest(exports.check(uploads, required_fields))
    return validated.withColumn("cut_pct", typed_cut(col("cut_text")))


def validate_uploads_by_digest(uploads: DataFrame) -> DataFrame:
    """Run ``validate_uploads`` and use each file's digest as its ``exam_id``."""
    return validate_uploads(uploads).withColumn("exam_id", col("digest"))


def build_quarantine_files(validated: DataFrame, *partition_cols: str) -> DataFrame:
    """Build the files for each invalid upload, in ``quarantine/verdict=<verdict>/upload_id=<id>``.

    Each upload gets its original ``export.csv`` and a ``reason.json``. Columns in
    ``partition_cols`` add further directory levels.
    """
    reason = to_json(struct(*_REJECTION_COLUMNS)).cast("binary")
    content_by_name = create_map(
        lit(EXPORT_FILE), "csv_bytes", lit("reason.json"), reason
    )
    partition_dirs = map(folder_of, ("verdict", "upload_id", *partition_cols))
    invalid_uploads = validated.filter(~exports.is_valid_upload())
    files = invalid_uploads.select(
        "*", explode(content_by_name).alias("name", "content")
    )
    path = concat_ws("/", lit("quarantine"), *partition_dirs, "name")
    return files.select(col("upload_id").alias("owner"), path.alias("path"), "content")


def quarantine(validated: DataFrame, output_dir: str) -> None:
    """Write the quarantine files and empty any stale ones for the same uploads."""
    owners = validated.select(col("upload_id").alias("owner"))
    replace_files(build_quarantine_files(validated), owners, output_dir, "quarantine")


def validate_and_quarantine(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Validate uploads and quarantine invalid ones in one pass. The result omits ``csv_bytes``."""
    validated = materialise(
        validate_uploads(uploads).withColumn("csv_bytes", _rejected_bytes())
    )
    quarantine(validated, output_dir)
    return validated.drop("csv_bytes")


def scan_attempts(
    validated: DataFrame, fields: Iterable[str], **item_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Scan validated uploads, reading only the selected fields of each record.

    Args:
        validated: the output of ``validate_uploads``.
        fields: the attempt fields to read.
        item_exprs: extra named expressions over the item fields, such as ``exports.marks``.

    Returns:
        All uploads, with bytes retained only for invalid ones, and the records of the valid ones
        with their ``upload_id``, ``exam_id`` and ``row_no``.
    """
    item_cols = (expr.alias(name) for name, expr in item_exprs.items())
    attempts = exports.attempts(
        _parse_records(validated, with_items=bool(item_exprs)), "upload", *item_cols
    )
    rows = materialise(
        attempts.select(*_upload_columns(), "row_no", *fields, *item_exprs)
    )
    return _extract_uploads(rows), rows.filter("row_no > 0").drop("upload")


class ScannedExams:
    """The fully parsed contents of a set of validated uploads.

    Attributes:
        uploads: all uploads, with bytes retained only for invalid ones.
        sound: the valid uploads.
    """

    def __init__(self, validated: DataFrame):
        self._rows = materialise(
            exports.unpivot(
                _parse_records(validated, with_items=True), *_upload_columns()
            )
        )
        self.uploads = _extract_uploads(self._rows)
        self.sound = self.uploads.filter(exports.is_valid_upload()).drop("csv_bytes")

    def tables(self, exams: DataFrame | None = None) -> ExamTables:
        """Build normalised tables for the given valid uploads (default all), one per ``exam_id``."""
        rows = self._rows
        if exams is not None:
            excluded_ids = materialise(
                self.sound.select("upload_id").join(exams, "upload_id", "anti")
            )
            rows = lookup_join(rows, excluded_ids, ["upload_id"], "anti")
        attempts, observations, responses = exports.split(rows, "exam_id")
        return ExamTables(
            exams=self.sound if exams is None else exams,
            candidates=normalise.candidates(attempts),
            forms=normalise.forms(attempts),
            items=normalise.items(observations).drop("row_no"),
            responses=responses,
        )


def override_cut_pct(exams: DataFrame, cut_pct: float | None) -> DataFrame:
    """Set the cut score of all ``exams`` to ``cut_pct``. If it is None, each keeps its own."""
    if cut_pct is None:
        return exams
    if not 0 < cut_pct < 100:
        raise ValueError(
            f"a cut must lie strictly between 0 and 100 percent, not at {cut_pct}"
        )
    return exams.withColumn("cut_pct", lit(float(cut_pct)))


def attach_file_content(exams: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add each exam's upload bytes as ``content``. With many exams, the join shuffles the bytes."""
    return uploads.select("upload_id", col("csv_bytes").alias("content")).join(
        exams, "upload_id"
    )


def _rejected_bytes() -> Column:
    return when(~exports.is_valid_upload(), col("csv_bytes")).alias("csv_bytes")


def _parse_records(validated: DataFrame, with_items: bool) -> DataFrame:
    """Run ``exports.records`` with a header row for every file, keyed by the ``upload`` struct."""
    upload = struct(*validated.drop("csv_bytes").columns, _rejected_bytes()).alias(
        "upload"
    )
    bytes_to_parse = when(exports.is_valid_upload(), col("csv_bytes")).otherwise(
        lit(_INVALID_FILE_PLACEHOLDER)
    )
    files = validated.select(upload, bytes_to_parse.alias("csv_bytes"))
    return exports.records(files, "upload", with_items, with_header=True)


def _upload_columns() -> list[Column]:
    """Return the id columns, plus the ``upload`` struct populated only on header rows."""
    upload = when(col("row_no") == 0, col("upload")).alias("upload")
    return [col("upload.upload_id"), col("upload.exam_id"), upload]


def _extract_uploads(rows: DataFrame) -> DataFrame:
    return rows.filter("row_no = 0").select("upload.*")
