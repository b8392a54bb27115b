"""Jobs that load and incrementally update stored tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from gradeloom.functions.dates import utc_quarter
from gradeloom.jobs import intake
from gradeloom.model import CANDIDATE_KEY, COLUMNS, EXAM_KEY, FORM_KEY, ExamTables
from gradeloom.operators import normalise
from gradeloom.operators.skew import lookup_join
from gradeloom.operators.uploads import get_latest_uploads
from gradeloom.session import run_concurrently
from gradeloom.sources import exports
from gradeloom.sources.batches import KeyedTable, create_upsert_table
from gradeloom.sources.store import ExamStore, compute_reconciliation_totals
from gradeloom.workspace import materialise

_INITIAL_LOAD = "initial"


def load_exports(
    uploads: DataFrame, store_dir: str, cut_pct: float | None = None
) -> DataFrame:
    """Load each exam's latest valid upload and return the store's reconciliation totals.

    A loaded exam fully replaces its stored version; other exams are unaffected. Invalid files are
    not loaded and go to the store's ``quarantine`` folder. Exams are stored with ``cut_pct`` if
    given, otherwise with the cut score entered with their upload.
    """
    store = ExamStore(uploads.sparkSession, store_dir)
    scanned = intake.ScannedExams(
        intake.override_cut_pct(intake.validate_uploads(uploads), cut_pct)
    )
    run_concurrently(
        uploads.sparkSession,
        lambda: intake.quarantine(scanned.uploads, store_dir),
        lambda: store.replace(
            scanned.tables(get_latest_uploads(scanned.sound, EXAM_KEY))
        ),
    )
    return compute_reconciliation_totals(store.read())


def store_new_files(scanned: intake.ScannedExams, store: ExamStore) -> None:
    """Add the files not yet in the store, from a scan of ``intake.validate_uploads_by_digest``.

    The stored digests are first semi-joined with the incoming ones, to avoid shuffling them all.
    """
    incoming = materialise(
        get_latest_uploads(scanned.sound, EXAM_KEY).select(
            *EXAM_KEY, "upload_id", "cut_pct"
        )
    )
    existing_ids = store.exam_ids().join(incoming, EXAM_KEY, "semi")
    new_exams = materialise(incoming.join(existing_ids, EXAM_KEY, "anti"))
    if not new_exams.isEmpty():
        store.replace(scanned.tables(new_exams))


def recover_exports(
    uploads: DataFrame, store_dir: str, encoding: str | None = None
) -> DataFrame:
    """Load the rejected uploads that are valid when decoded as ``encoding``, each as its own exam.

    The rest go to the store's ``quarantine`` unchanged. Without an encoding, all of them do.

    Returns:
        One row per rejected upload with its ``status``: ``other_fault`` (not an encoding error),
        ``undecodable``, ``still_unsound`` or ``recovered``. Recovered uploads also have the
        ``digest`` of the transcoded file and their reconciliation totals.
    """
    rejected = exports.check(uploads).filter(~exports.is_valid_upload())
    original_cols = [
        col("csv_bytes").alias("original"),
        col("verdict").alias("first_verdict"),
    ]
    transcoded = intake.transcode_uploads(
        rejected.select(*uploads.columns, *original_cols), encoding
    )
    status = (
        when(col("first_verdict") != "not_utf8", "other_fault")
        .when(col("verdict") == "not_utf8", "undecodable")
        .when(exports.is_valid_upload(), "recovered")
        .otherwise("still_unsound")
    )
    recovery_cols = {"status": status, "exam_id": col("upload_id").cast("string")}
    revalidated = materialise(
        intake.validate_uploads(transcoded).withColumns(recovery_cols)
    )
    intake.quarantine(revalidated.withColumn("csv_bytes", col("original")), store_dir)
    store = ExamStore(uploads.sparkSession, store_dir)
    store.replace(
        intake.ScannedExams(
            revalidated.filter(exports.is_valid_upload()).drop("original")
        ).tables()
    )
    outcomes = revalidated.select(
        "upload_id",
        "status",
        *(
            when(exports.is_valid_upload(), col(name)).alias(name)
            for name in ("digest", "exam_id")
        ),
    )
    return lookup_join(
        outcomes,
        compute_reconciliation_totals(store.read()).drop("upload_id"),
        EXAM_KEY,
        "left",
    ).drop(*EXAM_KEY)


def initialize_store(tables: ExamTables, store_dir: str) -> None:
    """Seed a store with exams that were loaded by other means. Later calls are no-ops."""
    store = ExamStore(tables.exams.sparkSession, store_dir)
    if not store.has(_INITIAL_LOAD):
        exams = tables.exams.withColumn("upload_id", lit(None))
        store.replace(replace(tables, exams=exams), _INITIAL_LOAD)


def upsert_attempts(
    attempts: DataFrame, store_dir: str
) -> tuple[KeyedTable, KeyedTable]:
    """Upsert attempts into the stored candidate and form tables, one batch per calendar quarter.

    The record with the highest ``row_no`` is kept, regardless of batch order. Batches that were
    already applied are skipped, so an interrupted run resumes where it left off.
    """
    spark = attempts.sparkSession
    exam_id_ddl = f"exam_id {attempts.schema['exam_id'].dataType.simpleString()}"
    candidates, forms = (
        create_upsert_table(
            spark,
            f"{store_dir}/{name}",
            f"{exam_id_ddl}, {COLUMNS[name]}",
            key,
            "row_no",
        )
        for name, key in (("candidates", CANDIDATE_KEY), ("forms", FORM_KEY))
    )

    def upsert_batch(batch_name: str, batch: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: candidates.apply(batch_name, normalise.candidates(batch)),
            lambda: forms.apply(batch_name, normalise.forms(batch)),
        )

    for batch_name, batch in _split_by_quarter(attempts):
        upsert_batch(batch_name, batch)
    return candidates, forms


def _split_by_quarter(attempts: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split attempts by UTC quarter, oldest first, using range filters for predicate pushdown.

    Each batch name includes a checksum of its rows, so only an exact replay is treated as already
    applied. Row hashes are summed, so order does not matter and duplicates do not cancel out.
    """
    submitted_at = col("submitted_at")
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28)"))
    quarter_stats = attempts.groupBy(utc_quarter(submitted_at)).agg(
        checksum, unix_micros(F.min(submitted_at)), unix_micros(F.max(submitted_at))
    )
    return [
        (
            f"{quarter}-{int(hash_sum) % 2**64:016x}",
            attempts.filter(
                submitted_at.between(
                    *[timestamp_micros(lit(bound)) for bound in bounds]
                )
            ),
        )
        for quarter, hash_sum, *bounds in sorted(quarter_stats.collect())
    ]
