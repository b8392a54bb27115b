"""Keep a store in sync with a folder whose exports are added, completed and corrected.

Spark's file source tracks files by path only, and skips empty files. However, all exports get the
same default name, and a file being copied is visible before it is complete. This job therefore
compares each listing with the stored state of every file, and reads those that may have changed.
"""

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when, xxhash64

from gradeloom.functions.arithmetic import coalesce_zero
from gradeloom.jobs import intake
from gradeloom.jobs.loading import store_new_files
from gradeloom.model import EXAM_KEY, ExamTables
from gradeloom.operators.skew import lookup_join
from gradeloom.session import run_concurrently
from gradeloom.sources.batches import create_upsert_table
from gradeloom.sources.exports import is_valid_upload
from gradeloom.sources.files import write_files
from gradeloom.sources.folders import list_exports, read_exports
from gradeloom.sources.store import ExamStore, compute_reconciliation_totals
from gradeloom.workspace import materialise, short_lived_scratch

FILES_PER_BATCH = 10_000

_FILE_METADATA_COLUMNS = ("n_bytes", "modified_ms")
_STATE_SCHEMA = (
    "path string, n_bytes bigint, modified_ms bigint, digest string, verdict string, "
    "sound_digest string, n_versions bigint, n_rejected bigint"
)
# Seconds until a file system's mtime is sure to advance, at whole-second and sub-second resolution.
_COARSE_TICK, _FINE_TICK = 2.0, 0.02


class FolderWatch:
    """Loads each distinct valid file content into ``store`` as an exam, and tracks per-file state.

    A *version* is a file's initial content, or content that differs from the previous one. Invalid
    versions are written to ``quarantine/verdict=<verdict>/upload_id=<path>/version=<n>``. A file
    that is deleted from the folder keeps its last state.

    Args:
        spark: the Spark session to use.
        folder: the root for the store, file states and quarantine, outside the watched folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.states = create_upsert_table(
            spark, f"{folder}/states", _STATE_SCHEMA, ["path"]
        )
        self.store = ExamStore(spark, f"{folder}/store")
        self.tables = [self.states, self.store]
        self._folder = folder

    def look(
        self,
        inbox: str,
        files_per_batch: int = FILES_PER_BATCH,
        encoding: str | None = None,
    ) -> int:
        """Ingest files in ``inbox`` that are new or changed in size or mtime; return their count.

        If there are none, nothing is read or written. An interrupted run is recovered by the next
        one, because a file's state is committed only after all its other processing is done.
        """
        with short_lived_scratch():
            listing = list_exports(self.store.spark, inbox)
            listed_at = time.monotonic()
            previous_states = self.states.read().select(
                "path", struct("*").alias("before")
            )
            previous_metadata = struct(
                *(col(f"before.{name}") for name in _FILE_METADATA_COLUMNS)
            )
            joined_df = listing.join(previous_states, "path", "left")
            changed_files = materialise(
                joined_df.filter(struct(*_FILE_METADATA_COLUMNS) != previous_metadata)
            )
            n_files, has_coarse_mtime = changed_files.selectExpr(
                "count(*)", "any(modified_ms % 1000 = 0)"
            ).first()
            # Wait so that a write just after our read gets a different mtime and is detected.
            mtime_resolution = _COARSE_TICK if has_coarse_mtime else _FINE_TICK
            time.sleep(max(0, listed_at + mtime_resolution - time.monotonic()))
            n_batches = math.ceil(n_files / files_per_batch)
            for batch_index in range(n_batches):
                batch_df = changed_files.filter(
                    pmod(xxhash64("path"), lit(n_batches)) == batch_index
                )
                with short_lived_scratch():
                    self._take_in(
                        batch_df,
                        intake.transcode_uploads(
                            read_exports(batch_df, inbox), encoding
                        ),
                    )
        return n_files

    def read(self) -> DataFrame:
        """Return ``n_versions``, ``n_rejected`` and ``status`` per ``path``.

        A file is ``current`` if its latest version is valid, ``stale`` if only an earlier one is,
        and otherwise ``rejected``. Current and stale files include the ``digest`` and reconciliation
        totals of their latest valid version.
        """
        has_valid_version = col("sound_digest").isNotNull()
        status = (
            when(is_valid_upload(), "current")
            .when(has_valid_version, "stale")
            .otherwise("rejected")
        )
        files = self.states.read().withColumns(
            {"status": status, "digest": col("sound_digest")}
        )
        files = files.select(
            "path", "n_versions", "n_rejected", "status", "verdict", "digest"
        )
        totals = compute_reconciliation_totals(self.store.read()).withColumnRenamed(
            "exam_id", "digest"
        )
        metric_columns = totals.drop("digest", "upload_id", "cut_pct").columns
        return lookup_join(files, totals, ["digest"], "left").select(
            *files.columns, *metric_columns
        )

    def exams(self, path: str | None = None) -> ExamTables:
        """Return the latest valid version of one or all files, using the path as ``exam_id``."""
        files = (
            self.states.read()
            .select(col("sound_digest").alias("exam_id"), "path")
            .dropna()
        )
        digest = None
        if path is not None:
            files = files.filter(col("path") == path)
            digest = files.agg(F.max("exam_id")).first()[0] or ""

        def rekey_by_path(df: DataFrame) -> DataFrame:
            return (
                lookup_join(df, files, EXAM_KEY)
                .withColumn("exam_id", col("path"))
                .drop("path")
            )

        return ExamTables(*map(rekey_by_path, vars(self.store.read(digest)).values()))

    def _take_in(self, batch_df: DataFrame, uploads: DataFrame) -> None:
        scanned = intake.ScannedExams(intake.validate_uploads_by_digest(uploads))
        digest = col("digest")
        is_new_version = ~digest.eqNullSafe(col("before.digest"))
        states = scanned.uploads.join(
            batch_df, col("upload_id") == col("path")
        ).withColumns(
            {
                "n_versions": coalesce_zero("before.n_versions")
                + is_new_version.cast("int"),
                "n_rejected": coalesce_zero("before.n_rejected")
                + (is_new_version & ~is_valid_upload()).cast("int"),
                "sound_digest": coalesce(
                    when(is_valid_upload(), digest), "before.sound_digest"
                ),
            }
        )
        new_versions = states.filter(is_new_version).withColumnRenamed(
            "n_versions", "version"
        )
        run_concurrently(
            uploads.sparkSession,
            lambda: write_files(
                intake.build_quarantine_files(new_versions, "version"), self._folder
            ),
            lambda: store_new_files(scanned, self.store),
        )
        self.states.apply(None, states)
