"""Tests that stored tables handle overwrites, replays and interruptions without data loss or duplicates."""

import pytest

from gradeloom.jobs import loading
from gradeloom.sources.batches import create_counter_table
from gradeloom.sources.folders import read_export_folder
from gradeloom.sources.store import (
    STORE_BUCKETS_KEY,
    ExamStore,
    compute_reconciliation_totals,
)
from gradeloom.sources.warehouse import Warehouse
from tests.support.small_exam import ADA, BO, FULL_EXPORT, export
from tests.support.tables import write_files, write_warehouse


def counts(totals_df) -> dict[str, tuple]:
    columns = ("n_candidates", "n_forms", "n_items", "n_responses")
    rows = totals_df.select("exam_id", *columns).collect()
    return {exam_id.removesuffix(".csv"): tuple(totals) for exam_id, *totals in rows}


@pytest.fixture
def load(spark, tmp_path_factory, tmp_path):
    def run(**exports: bytes):
        files = {f"{exam_id}.csv": content for exam_id, content in exports.items()}
        uploads_df = read_export_folder(
            spark, write_files(tmp_path_factory.mktemp("exports"), files)
        )
        return counts(loading.load_exports(uploads_df, str(tmp_path)))

    return run


def test_reload_replaces_whole_exams_and_leaves_others_unchanged(spark, load, tmp_path):
    load(
        kept=FULL_EXPORT,
        emptied=FULL_EXPORT,
        corrected=FULL_EXPORT,
        repeated=FULL_EXPORT,
    )
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    expected = {
        "kept": (4, 1, 3, 12),
        "repeated": (4, 1, 3, 12),
        "emptied": (0, 0, 0, 0),
        "corrected": (1, 1, 3, 3),
        "new": (1, 1, 3, 6),
    }
    assert expected == load(
        kept=b"no export",
        emptied=export(),
        corrected=export(BO),
        repeated=FULL_EXPORT,
        new=export(ADA, ADA),
    )
    store = ExamStore(spark, str(tmp_path))
    store.compact()
    assert counts(compute_reconciliation_totals(store.read())) == expected
    assert all(
        "=0000000003-compaction-" in name
        for name in store.read().responses.inputFiles()
    )
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_uncommitted_load_is_not_visible_to_readers(spark, load, stop_once, tmp_path):
    counts_before = load(maths=FULL_EXPORT)
    stop_once(f"{tmp_path.name}/_finished/0000000002")
    with pytest.raises(InterruptedError):
        load(maths=export(ADA))
    assert (
        counts(compute_reconciliation_totals(ExamStore(spark, str(tmp_path)).read()))
        == counts_before
    )
    assert load(maths=export(ADA)) == {"maths": (1, 1, 3, 3)}


def test_reading_one_exam_scans_one_bucket(
    spark, load, configure, unreadable, tmp_path
):
    configure(STORE_BUCKETS_KEY, 5)
    load(**{f"exam{number}": FULL_EXPORT for number in range(30)})
    configure(STORE_BUCKETS_KEY, 64)
    load(exam7=export(BO))
    (exam_bucket,) = tmp_path.glob("responses/load=0000000002-*/bucket=*")
    files = list(tmp_path.glob("*/load=*/bucket=*/*.parquet"))
    assert len(files) == 5 * (5 + 1)
    with unreadable(path for path in files if path.parent.name != exam_bucket.name):
        store = ExamStore(spark, str(tmp_path))
        assert counts(compute_reconciliation_totals(store.read("exam7.csv"))) == {
            "exam7": (1, 1, 3, 3)
        }


def test_compaction_preserves_concurrent_load(spark, load, monkeypatch, tmp_path):
    load(maths=FULL_EXPORT)
    load(physics=FULL_EXPORT)
    store = ExamStore(spark, str(tmp_path))
    original_write = store._write
    monkeypatch.setattr(
        store, "_write", lambda *args: load(maths=export(ADA)) and original_write(*args)
    )
    store.compact()
    assert counts(compute_reconciliation_totals(store.read())) == {
        "maths": (1, 1, 3, 3),
        "physics": (4, 1, 3, 12),
    }
    assert load(maths=export())["maths"] == (0, 0, 0, 0)


def test_upsert_applies_distinct_batches_of_equal_size_and_skips_replays(
    spark, tmp_path
):
    for candidate_id in "787":
        attempts = [{"row_no": 1, "candidate_id": candidate_id}]
        folder = write_warehouse(tmp_path / candidate_id, attempts=attempts)
        table, _ = loading.upsert_attempts(
            Warehouse(spark, folder).attempts, str(tmp_path)
        )
    assert sorted(row.candidate_id for row in table.read().collect()) == ["7", "8"]
    assert len(table.batches.finished()) == 2


def test_counters_stay_correct_across_replays_and_compactions(
    spark, tmp_path, stop_once
):
    table = create_counter_table(spark, str(tmp_path), "key string, n bigint", ["key"])
    assert table.read().isEmpty()
    batch_df = spark.sql("VALUES ('a', 1), (NULL, 10) AS batch(key, n)")
    for batch_ids in ("112", "3324"):
        for batch_id in batch_ids:
            table.apply(batch_id, batch_df)
        stop_once("-compaction-")
        with pytest.raises(InterruptedError):
            table.compact()
        table.compact()
    for batch_id in "15":
        table.apply(batch_id, batch_df)
    assert dict(table.read().collect()) == {"a": 5, None: 50}
    assert len(table.batches.current()) == 2
