"""Tests that direct file I/O in tasks and Spark's reader and writer give identical results."""

import pytest
from pyspark.sql.functions import lit

from gradeloom.cli import main
from gradeloom.sources import files, folders, spark_files
from tests.support.small_exam import ADA, BO, FULL_EXPORT, export
from tests.support.tables import write_files, read_csv

# Contents with varied trailing bytes, under names that Spark would treat as hidden or as globs.
FILE_CONTENTS = {
    "plain.csv": b"a,b\r\n1,2\r\n",
    "no end/100% [é]{x}*.csv": b'"cut off',
    "_old/.hidden.csv": b"\x00\xff\xfe",
    "_old/shown.CSV": b"\n",
    "key=value/_resit.csv": b"x",
    "zero.csv": b"",
}


@pytest.fixture(params=["direct", "through Spark"])
def folder(request, tmp_path, mounted) -> str:
    return str(tmp_path) if request.param == "direct" else mounted


def read_files_from_disk(directory) -> dict[str, bytes]:
    paths = (path for path in directory.rglob("*") if path.suffix.lower() == ".csv")
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def test_paginated_listing_reads_every_file(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_LISTED_AT_ONCE", 4)
    monkeypatch.setattr(spark_files, "_PAGE", 4)
    write_files(tmp_path, FILE_CONTENTS | {"notes.txt": b"no export"})
    listing_df = folders.list_exports(spark, folder)
    assert len(listing_df.inputFiles()) == 2
    missing_file_df = listing_df.limit(1).withColumn("path", lit("vanished.csv"))
    uploads_df = folders.read_exports(listing_df.union(missing_file_df), folder)
    assert sorted(uploads_df.select("upload_id", "csv_bytes").collect()) == sorted(
        FILE_CONTENTS.items()
    )
    (upload,) = folders.read_export_folder(spark, f"{folder}/notes.txt").collect()
    assert (upload.upload_id, upload.csv_bytes) == ("notes.txt", b"no export")


def test_write_files_preserves_bytes_and_overwrites_existing_files(
    spark, folder, tmp_path
):
    write_files(
        tmp_path, {"plain.csv": b"older", "zero.csv": b"older", "mine.csv": b"my own"}
    )
    chunks = [
        *FILE_CONTENTS.items(),
        *(("joined.csv", bytes([byte])) for byte in b"zyx\nabc"),
    ]
    df = spark.createDataFrame(chunks, "path string, content binary").coalesce(1)
    files.write_files(df, folder)
    assert read_files_from_disk(tmp_path) == FILE_CONTENTS | {
        "joined.csv": b"zyx\nabc",
        "mine.csv": b"my own",
    }
    assert not list(tmp_path.glob("_staging*"))


def test_failed_spark_write_publishes_no_files(spark, mounted, tmp_path):
    df = spark.range(4).selectExpr(
        "id || '.csv' AS path", "string(1 / (3 - id)) AS content"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        files.write_files(df, mounted)
    assert read_files_from_disk(tmp_path) == {}


def test_next_run_truncates_files_from_interrupted_run(
    spark, folder, tmp_path, stop_once
):
    def replace(owners: str, *paths: str) -> None:
        rows = [(path[0], path, "text") for path in paths]
        files.replace_files(
            spark.createDataFrame(rows, "owner string, path string, content string"),
            spark.createDataFrame(list(zip(owners)), "owner string"),
            folder,
            "test",
        )

    replace("ab", "a1.csv", "b1.csv")
    stop_once("_finished/0000000003")
    with pytest.raises(InterruptedError):
        replace("a", "a2.csv")
    replace("a", "a3.csv")
    assert read_files_from_disk(tmp_path) == {
        "a1.csv": b"",
        "a2.csv": b"",
        "a3.csv": b"text",
        "b1.csv": b"text",
    }

    write_files(tmp_path, {"a1.csv": b"my own, now that the name is free"})
    replace("a")
    assert {
        name for name, content in read_files_from_disk(tmp_path).items() if content
    } == {"a1.csv", "b1.csv"}


def test_long_partition_values_map_to_distinct_directories(spark, tmp_path):
    df = spark.range(2).selectExpr(
        "repeat('é', 200) || id AS exam_id", "string(id) AS content"
    )
    files.write_files(
        df.withColumn("path", files.partition_file_path("exam_id", "a.csv")),
        str(tmp_path),
    )
    assert sorted(read_files_from_disk(tmp_path).values()) == [b"0", b"1"]


def test_roster_supports_paths_accessible_only_through_spark(spark, mounted, tmp_path):
    command = [
        "roster",
        f"{mounted}/in",
        f"{mounted}/out",
        "--mail-domain",
        "school.example",
    ]
    special_chars_attempt = ("007", ' A, "B" ', "two\r\nlines", *ADA[3:])
    write_files(
        tmp_path / "in",
        {
            "_resit.csv": FULL_EXPORT,
            "m.csv": export(special_chars_attempt),
            "zero.csv": b"",
        },
    )
    main(command)
    write_files(tmp_path / "in", {"_resit.csv": export(BO)})
    main(command)
    assert {
        p.parent.name: read_csv(p)[1:] for p in tmp_path.glob("out/*/roster.csv")
    } == {
        "exam_id=_resit.csv": [["Bo", "Bakker", "KEY102", "102@school.example"]],
        "exam_id=m.csv": [
            [*special_chars_attempt[1:3], "KEY007", "007@school.example"]
        ],
    }
    assert (
        tmp_path / "out/quarantine/verdict=empty/upload_id=zero.csv/reason.json"
    ).read_text()
