"""Ingest uploads as they arrive, deduplicating files by content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from gradeloom.jobs import intake
from gradeloom.jobs.loading import store_new_files
from gradeloom.operators.skew import repartition_small_scan
from gradeloom.session import run_concurrently
from gradeloom.sources.batches import create_upsert_table
from gradeloom.sources.files import write_files
from gradeloom.sources.store import ExamStore, compute_reconciliation_totals
from gradeloom.sources.warehouse import Warehouse
from gradeloom.streaming import runner

_RECEIPT_SCHEMA = (
    "upload_id bigint, uploaded_at timestamp, file_name string, digest string, cut_pct double, "
    "verdict string, n_missing int, first_missing string"
)


class UploadIngest:
    """Loads each distinct valid export into ``store`` as an exam keyed by its content digest.

    Every upload gets a receipt with its validation verdict, and invalid uploads are quarantined.
    Ingestion is idempotent: content that is already stored is skipped, so resent files and replayed
    batches create no duplicates. A batch reads only the digests from earlier batches.

    Args:
        spark: the session used to read the tables.
        folder: the root folder for the store, receipts, quarantine and checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.receipts = create_upsert_table(
            spark, f"{folder}/receipts", _RECEIPT_SCHEMA, ["upload_id"]
        )
        self.store = ExamStore(spark, f"{folder}/store")
        self.tables = [self.receipts, self.store]
        self._folder = folder

    def start(self, uploads: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on the ``uploads`` stream."""
        return runner.start(uploads, self._folder, self._ingest, interval)

    def follow(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with the warehouse tables as its source."""
        return self.start(warehouse.stream("uploads", "*"), interval)

    def read(self) -> DataFrame:
        """Return ``first_upload_id``, ``n_uploads`` and reconciliation totals per ``digest``."""
        totals = compute_reconciliation_totals(self.store.read()).withColumnRenamed(
            "exam_id", "digest"
        )
        return (
            self.receipts.read()
            .groupBy("digest")
            .agg(
                F.min("upload_id").alias("first_upload_id"),
                count("*").alias("n_uploads"),
            )
            .join(totals, "digest")
        )

    def _ingest(self, uploads: DataFrame, batch_no: int) -> None:
        """Process a batch. Receipts are written last, so a receipt implies a processed upload."""
        if self.receipts.has(str(batch_no)):
            return
        scanned = intake.ScannedExams(
            intake.validate_uploads_by_digest(repartition_small_scan(uploads))
        )
        run_concurrently(
            uploads.sparkSession,
            lambda: write_files(
                intake.build_quarantine_files(scanned.uploads), self._folder
            ),
            lambda: store_new_files(scanned, self.store),
        )
        self.receipts.apply(str(batch_no), scanned.uploads)
