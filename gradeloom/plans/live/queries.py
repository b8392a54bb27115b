"""Queries that replay the input tables through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.plans.result import result
from gradeloom.streaming import monitors
from gradeloom.streaming.ingest import UploadIngest
from gradeloom.streaming.mark_history import MarkHistory
from gradeloom.streaming.replay import ReplayWarehouse
from gradeloom.workspace import new_unique_path


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports as they arrive, deduplicating repeated uploads by content hash."""
    return result(
        _run_streaming_job(UploadIngest, spark, data_dir),
        "digest first_upload_id n_uploads n_candidates n_forms n_items n_responses n_marked",
    )


def stream_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each question's difficulty as responses arrive."""
    return _run_streaming_job(monitors.ItemScores, spark, data_dir)


def stream_choice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count selected choices, to detect a wrong answer key during the exam."""
    return _run_streaming_job(monitors.ChoiceCounts, spark, data_dir)


def stream_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update pass rates as attempts and marks arrive; resits supersede earlier attempts."""
    return _run_streaming_job(monitors.PassRates, spark, data_dir)


def stream_marking_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the number of marked and pending responses per exam and day."""
    return _run_streaming_job(monitors.MarkingProgress, spark, data_dir)


def stream_mark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each mark was assigned, changed or withdrawn as corrected exports arrive."""
    return result(
        _run_streaming_job(MarkHistory, spark, data_dir),
        "exam_id candidate_id item_id version points from_upload_id marked_at until_upload_id",
    )


def _run_streaming_job(
    job_class: type, spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(spark, new_unique_path(spark, "stream"))
    job.follow(ReplayWarehouse(spark, data_dir)).awaitTermination()
    return job.read()
