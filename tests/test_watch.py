"""Tests that FolderWatch tracks file state across completed uploads, corrections and interruptions."""

import os
from hashlib import md5

import pytest

from gradeloom.sources.store import compute_reconciliation_totals
from gradeloom.streaming import watch
from gradeloom.streaming.watch import FolderWatch
from tests.support.small_exam import ADA, BO, FULL_EXPORT, export
from tests.support.tables import write_files

# Synthetic test data: an export truncated inside a quoted field, and a corrected export of the same size.
TRUNCATED_EXPORT = FULL_EXPORT + b'"105'
CORRECTED_EXPORT = FULL_EXPORT.replace(b'"2,5"', b'"3,5"')


@pytest.fixture
def look(spark, tmp_path):
    """Return a helper that writes files, scans the folder with a new watcher and returns each file's state."""

    def write_and_scan(files_per_batch: int = 100, **files: bytes) -> dict[str, tuple]:
        watcher = FolderWatch(spark, str(tmp_path / "out"))
        csv_files = {f"{name}.csv": content for name, content in files.items()}
        watcher.look(write_files(tmp_path / "in", csv_files), files_per_batch)
        states_df = watcher.read().select(
            "path", "n_versions", "n_rejected", "status", "response_points"
        )
        return {
            path.removesuffix(".csv"): tuple(state)
            for path, *state in states_df.collect()
        }

    return write_and_scan


def read_stored_digests(spark, tmp_path) -> list[str]:
    """Return the sorted digests from committed loads, including superseded ones that readers filter out."""
    store = FolderWatch(spark, str(tmp_path / "out")).store
    return sorted(row.exam_id for row in store.exam_ids().collect())


def compute_digests(*contents: bytes) -> list[str]:
    return sorted(md5(content).hexdigest() for content in contents)


def test_tracks_completed_corrected_and_corrupted_versions_per_path(
    spark, look, tmp_path
):
    assert look(a=b"", b=FULL_EXPORT, c=TRUNCATED_EXPORT) == {
        "a": (1, 1, "rejected", None),
        "b": (1, 0, "current", 17.5),
        "c": (1, 1, "rejected", None),
    }
    assert look(
        a=FULL_EXPORT, b=CORRECTED_EXPORT, c=TRUNCATED_EXPORT, files_per_batch=2
    ) == {
        "a": (2, 1, "current", 17.5),
        "b": (2, 0, "current", 18.5),
        "c": (1, 1, "rejected", None),
    }
    assert look(a=TRUNCATED_EXPORT, b=FULL_EXPORT, c=export()) == {
        "a": (3, 2, "stale", 17.5),
        "b": (3, 0, "current", 17.5),
        "c": (2, 1, "current", 0),
    }
    assert read_stored_digests(spark, tmp_path) == compute_digests(
        FULL_EXPORT, CORRECTED_EXPORT, export()
    )
    assert spark.read.parquet(f"{tmp_path}/out/store/responses").count() == 2 * 12
    watcher = FolderWatch(spark, str(tmp_path / "out"))
    for path, expected_counts in [
        (None, {"a.csv": 12, "b.csv": 12, "c.csv": 0}),
        ("b.csv", {"b.csv": 12}),
    ]:
        assert (
            dict(
                compute_reconciliation_totals(watcher.exams(path))
                .select("exam_id", "n_responses")
                .collect()
            )
            == expected_counts
        )
    quarantined_paths = tmp_path.glob("out/quarantine/*/*/*/export.csv")
    assert {
        "/".join(path.parts[-4:-1]): path.read_bytes() for path in quarantined_paths
    } == {
        "verdict=empty/upload_id=a.csv/version=1": b"",
        "verdict=bad_record/upload_id=a.csv/version=3": TRUNCATED_EXPORT,
        "verdict=bad_record/upload_id=c.csv/version=1": TRUNCATED_EXPORT,
    }


def test_skips_reads_and_writes_when_folder_is_unchanged(look, tmp_path, monkeypatch):
    def get_output_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in tmp_path.glob("out/**/*")}

    states_before = look(a=FULL_EXPORT, b=FULL_EXPORT, c=b"")
    mtimes_before = get_output_mtimes()
    monkeypatch.setattr(watch, "read_exports", None)
    assert (look(), get_output_mtimes()) == (states_before, mtimes_before)


def test_detects_change_from_size_alone_or_earlier_mtime(look, tmp_path):
    path = tmp_path / "in" / "a.csv"
    for n_prior_versions, (content, mtime) in enumerate(
        [(b"", 500), (FULL_EXPORT, 500), (CORRECTED_EXPORT, 9)]
    ):
        write_files(path.parent, {path.name: content})
        os.utime(path, (mtime, mtime))
        assert look()["a"][0] == n_prior_versions + 1


@pytest.mark.parametrize("stop_at", ["store", "states"])
def test_recovers_from_interruption_without_data_loss_or_duplicates(
    spark, look, stop_once, tmp_path, stop_at
):
    look(a=export(ADA))
    stop_once(f"{stop_at}/_finished")
    with pytest.raises(InterruptedError):
        look(a=export(BO), b=b"")
    assert look() == {"a": (2, 0, "current", 5.5), "b": (1, 1, "rejected", None)}
    assert read_stored_digests(spark, tmp_path) == compute_digests(
        export(ADA), export(BO)
    )
