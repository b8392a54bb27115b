"""Maintain the change history of every mark as corrected exports arrive in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, inline, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from gradeloom.jobs import intake
from gradeloom.model import EXAM_KEY, POINTS_TYPE
from gradeloom.operators.skew import (
    repartition_by_size,
    get_latest_records,
    lookup_join,
    repartition_small_scan,
)
from gradeloom.operators.uploads import UPLOAD_ORDER, mark_history
from gradeloom.session import run_concurrently
from gradeloom.sources import exports
from gradeloom.sources.batches import CommitLog, KeyedTable
from gradeloom.sources.files import write_files
from gradeloom.sources.warehouse import Warehouse
from gradeloom.streaming import runner
from gradeloom.workspace import materialise

_UPLOAD_SCHEMA = "shard int, exam_id bigint, upload_id bigint"
_MARK_SCHEMA = f"candidate_id string, item_id string, points {POINTS_TYPE}"
_VALIDITY_SCHEMA = (
    "version bigint, from_upload_id bigint, marked_at timestamp, until_upload_id bigint"
)
_NUM_SHARDS = 4096


class MarkHistory:
    """Tracks when each mark was given, changed or withdrawn. Invalid uploads are quarantined.

    The marks of every upload are retained, because a late upload can split any validity interval.
    A batch recomputes the history only for its own exams. It looks them up in the narrow uploads
    table and reads stored marks only for the matches, so a batch of all-new exams reads none. Stored
    rows are sorted by a hash of the exam key, so Parquet statistics can skip nearly all other exams.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.tables = self._uploads, self._marks, self._history = [
            KeyedTable(CommitLog(spark, f"{folder}/{name}"), schema, merge_fn)
            for name, schema, merge_fn in (
                ("uploads", f"{_UPLOAD_SCHEMA}, uploaded_at timestamp", _sort_by_shard),
                ("marks", f"{_UPLOAD_SCHEMA}, {_MARK_SCHEMA}", _sort_by_shard),
                (
                    "history",
                    f"exam_id bigint, {_MARK_SCHEMA}, {_VALIDITY_SCHEMA}, batch_no bigint",
                    _filter_latest_per_exam,
                ),
            )
        ]

    def start(self, uploads: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on the ``uploads`` stream."""
        return runner.start(uploads, self._folder, self._take_in, interval)

    def follow(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with the warehouse tables as its source."""
        return self.start(warehouse.stream("uploads", "*"), interval)

    def read(self) -> DataFrame:
        """Return the ``mark_history`` of all uploads processed so far."""
        return self._history.read().drop("batch_no")

    def _take_in(self, uploads: DataFrame, batch_no: int) -> None:
        batch_name = str(batch_no)
        validated = intake.validate_uploads(repartition_small_scan(uploads))
        files, records = intake.scan_attempts(
            validated, ["candidate_id"], marks=exports.marks()
        )
        valid_files = files.filter(exports.is_valid_upload())
        new_uploads = materialise(
            valid_files.select(_shard(), *EXAM_KEY, *UPLOAD_ORDER)
        )
        n_marks = records.agg(F.sum(array_size("marks"))).first()[0] or 0
        records = repartition_by_size(records, ["upload_id"], n_marks)
        latest_attempts = get_latest_records(
            records, [*EXAM_KEY, "upload_id", "candidate_id"], "row_no"
        )
        marks = latest_attempts.select(
            _shard(), *EXAM_KEY, "upload_id", "candidate_id", inline("marks")
        )
        stored_marks = self._marks.read()
        same_exam_uploads = lookup_join(
            self._uploads.read(),
            new_uploads.select(*EXAM_KEY).distinct(),
            EXAM_KEY,
            "semi",
        )
        prior_uploads, *_ = run_concurrently(
            uploads.sparkSession,
            lambda: materialise(
                same_exam_uploads.join(new_uploads, "upload_id", "anti")
            ),
            lambda: write_files(intake.build_quarantine_files(files), self._folder),
            lambda: self._uploads.apply(batch_name, new_uploads, merge=True),
            lambda: self._marks.apply(batch_name, marks, merge=True),
        )
        if shards := [
            row.shard for row in prior_uploads.select("shard").distinct().collect()
        ]:
            shard_marks = stored_marks.filter(col("shard").isin(shards))
            prior_marks = shard_marks.join(prior_uploads, "upload_id", "semi")
            marks, n_marks = (
                marks.unionByName(prior_marks),
                n_marks + prior_marks.count(),
            )
        history = mark_history(new_uploads.unionByName(prior_uploads), marks, n_marks)
        self._history.apply(batch_name, history.withColumn("batch_no", lit(batch_no)))


def _shard() -> Column:
    return pmod(F.hash(*EXAM_KEY), lit(_NUM_SHARDS)).alias("shard")


def _sort_by_shard(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("shard")


def _filter_latest_per_exam(rows: DataFrame) -> DataFrame:
    latest_batches = rows.groupBy(*EXAM_KEY).agg(F.max("batch_no").alias("batch_no"))
    return lookup_join(
        rows, latest_batches, latest_batches.columns, "left_semi"
    ).select(*rows.columns)
