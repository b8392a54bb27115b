"""Tests that streaming results match batch results, even after a mid-batch interruption."""

import json
from hashlib import md5

import pytest
from pyspark.errors import StreamingQueryException
from gradeloom.sources.warehouse import RAW_SCHEMAS, parse_raw_columns
from gradeloom.streaming import monitors
from gradeloom.streaming.ingest import UploadIngest
from gradeloom.streaming.mark_history import MarkHistory
from gradeloom.streaming.replay import ReplayWarehouse
from tests.support.small_exam import ADA, BO, FULL_EXPORT, export
from tests.support.tables import read_table, write_table


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that appends rows to a table as a new file and streams all its files."""

    def append_and_stream(table: str, rows: list[dict]):
        folder = tmp_path / "inbox" / table
        write_table(folder / f"{len(list(folder.glob('*')))}.parquet", table, rows)
        return spark.readStream.schema(RAW_SCHEMAS[table]).parquet(str(folder))

    return append_and_stream


def stop_and_resume(start_query) -> None:
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_failed_resit_retracts_earlier_pass(spark, tmp_path, inbox):
    monitor = monitors.PassRates(spark, str(tmp_path / "monitor"))
    exams_df = spark.sql("SELECT 1L AS exam_id, 55D AS cut_pct")
    candidate = {"candidate_id": "0", "max_points": "60"}
    mark = candidate | {"row_no": 1, "item_id": "Q", "marked": "Ja"}
    snapshots = []
    for attempts, marks in [
        ([], [mark]),
        ([candidate | {"row_no": 1, "points": "33"}], []),
        ([candidate | {"row_no": 3, "points": "32"}], []),
        ([candidate | {"row_no": 2, "points": "60"}], [mark]),
    ]:
        streams = parse_raw_columns(inbox("attempts", attempts)), parse_raw_columns(
            inbox("responses", marks)
        )
        monitor.start(*streams, exams_df).awaitTermination()
        snapshots.append(
            [(row.n_graded, row.n_passed) for row in monitor.read().collect()]
        )
    assert snapshots == [[], [(1, 1)], [(1, 0)], [(1, 0)]]


@pytest.mark.parametrize("stop_at", ["store", "receipts"])
def test_ingest_deduplicates_resent_files(spark, tmp_path, inbox, stop_once, stop_at):
    ingest = UploadIngest(spark, str(tmp_path / "ingest"))
    ingest.start(
        inbox("uploads", [{"upload_id": 7, "csv_bytes": FULL_EXPORT}])
    ).awaitTermination()
    files = {3: FULL_EXPORT, 8: export(ADA), 9: b"no export"}
    uploads_df = inbox(
        "uploads", [{"upload_id": key, "csv_bytes": files[key]} for key in files]
    )
    stop_once(f"{stop_at}/_finished")
    stop_and_resume(lambda: ingest.start(uploads_df))

    stored_df = ingest.read().select(
        "digest", "first_upload_id", "n_uploads", "n_responses"
    )
    assert set(stored_df.collect()) == {
        (md5(files[3]).hexdigest(), 3, 2, 12),
        (md5(files[8]).hexdigest(), 8, 1, 3),
    }
    on_disk_df = spark.read.parquet(
        *ingest.store.read().responses.inputFiles(), mergeSchema=True
    )
    assert on_disk_df.filter("item_id IS NOT NULL").count() == 12 + 3
    (reason_path,) = tmp_path.glob("ingest/quarantine/*/*/reason.json")
    assert json.loads(reason_path.read_text())["upload_id"] == 9

    idle_query = ingest.start(uploads_df)
    idle_query.awaitTermination()
    assert sum(progress.numInputRows for progress in idle_query.recentProgress) == 0


@pytest.mark.parametrize(
    "kind", [UploadIngest, monitors.PassRates, monitors.MarkingProgress]
)
def test_later_batch_reads_only_digests_from_earlier_batches(
    spark, tmp_path, inbox, unreadable, kind
):
    job = kind(spark, str(tmp_path / "job"))

    def run_batch(batch_no: int) -> None:
        row = {
            "upload_id": batch_no,
            "csv_bytes": export(*[ADA] * batch_no),
            "row_no": batch_no,
        }
        row |= {"candidate_id": str(batch_no), "item_id": "Q", "marked": "Ja"}
        attempts_df, responses_df = (
            parse_raw_columns(inbox(table, [row]))
            for table in ("attempts", "responses")
        )
        inputs = {
            UploadIngest: [inbox("uploads", [row])],
            monitors.PassRates: [
                attempts_df,
                responses_df,
                spark.sql("SELECT 1L exam_id, 5D cut_pct"),
            ],
            monitors.MarkingProgress: [responses_df],
        }
        job.start(*inputs[kind]).awaitTermination()

    run_batch(1)
    with unreadable(
        p for p in tmp_path.glob("job/**/*.parquet") if "exams" not in p.parts
    ):
        run_batch(2)
    count_cols = {"n_uploads", "n_graded"} & set(job.read().columns) or {"n_marked"}
    assert job.read().groupBy().sum(*count_cols).first()[0] == 2


def test_late_upload_splits_mark_validity_interval(spark, tmp_path, inbox, stop_once):
    history = MarkHistory(spark, str(tmp_path / "marks"))
    initial_uploads = [
        {"upload_id": upload_id, "csv_bytes": export(ADA)} for upload_id in (1, 3)
    ]
    history.start(
        inbox("uploads", [*initial_uploads, {"upload_id": 4, "csv_bytes": b""}])
    ).awaitTermination()
    uploads_df = inbox(
        "uploads", [{"upload_id": 2, "csv_bytes": export((ADA[0], *BO[1:]))}]
    )
    stop_once("history/_finished")
    stop_and_resume(lambda: history.start(uploads_df))
    versions_df = history.read().select(
        "item_id version points from_upload_id until_upload_id".split()
    )
    assert sorted(map(tuple, versions_df.filter("item_id != 'I3'").collect())) == [
        ("I1", 1, 1, 1, None),
        ("I2", 1, 4, 1, 2),
        ("I2", 2, 2, 2, 3),
        ("I2", 3, 4, 3, None),
    ]
    assert (
        tmp_path / "marks/quarantine/verdict=empty/upload_id=4/reason.json"
    ).exists()


def test_batch_of_new_exams_does_not_read_existing_marks(
    spark, tmp_path, inbox, unreadable
):
    history = MarkHistory(spark, str(tmp_path / "job"))

    def run_batch(*exam_ids: int) -> None:
        rows = [
            {"upload_id": n, "exam_id": n, "csv_bytes": export(ADA)} for n in exam_ids
        ]
        history.start(inbox("uploads", rows)).awaitTermination()

    run_batch(*range(150))
    with unreadable(
        p for p in tmp_path.glob("job/*/*/*.parquet") if "uploads" not in p.parts
    ):
        run_batch(*range(150, 300))
    assert history.read().count() == 300 * 3


def test_replay_emits_all_rows_in_multiple_micro_batches(spark, sample_dir, tmp_path):
    warehouse = ReplayWarehouse(spark, sample_dir)
    batch_sizes = []
    writer = warehouse.stream("attempts", "*").writeStream.option(
        "checkpointLocation", str(tmp_path)
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == warehouse.attempts.count()
