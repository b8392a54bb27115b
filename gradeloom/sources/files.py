"""Read and write named files, such as exports and reports, on the executors.

Spark's built-in writers generate their own file names and append line endings, and its readers skip
empty files and names starting with an underscore or a dot. Users need exact file names such as
``report.md``, byte-identical exports and a validation result for every file. Two I/O paths provide
this, with identical results:

* Tasks open the files directly through PyArrow, without involving the driver.
* If PyArrow cannot access the location, Spark handles I/O with its own configuration
  (``spark_files``).
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    md5,
    substring,
    url_encode,
    when,
)

from gradeloom.operators.skew import repartition_for_expansion, lookup_join
from gradeloom.sources import spark_files
from gradeloom.sources.batches import create_upsert_table
from gradeloom.workspace import materialise, qualify_path

DIRECT_FILES_KEY = "spark.gradeloom.directFiles"

# URI schemes that differ between Hadoop and Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File systems limit names to 255 bytes, and some extend the name for a checksum file.
_MAX_PARTITION_VALUE_LENGTH = 180


def folder_of(key: str, value: Column | None = None) -> Column:
    """Build the partition folder name ``key=<value>``, URL-encoded to prevent path traversal.

    Values that are too long are truncated and suffixed with their hash to keep them unique.
    """
    encoded = url_encode((col(key) if value is None else value).cast("string"))
    hash_suffix = when(
        length(encoded) > _MAX_PARTITION_VALUE_LENGTH, md5(encoded)
    ).otherwise("")
    return concat(
        lit(f"{key}="), substring(encoded, 1, _MAX_PARTITION_VALUE_LENGTH), hash_suffix
    )


def partition_file_path(key: str, file_name: Column | str) -> Column:
    """Build the relative path ``key=<value>/file_name``."""
    return concat(folder_of(key), lit("/"), lit(file_name))


def read_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Read the ``content`` of each ``path`` under ``folder``, skipping missing files."""
    uri = get_direct_uri(files_df.sparkSession, folder)
    if uri is None:
        return spark_files.read(files_df.select("path"), folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for (path,) in _rows(batches):
            with suppress(FileNotFoundError), file_system.open_input_file(
                f"{root}/{path}"
            ) as file:
                yield pa.record_batch({"path": [path], "content": [file.read()]})

    paths_df = repartition_for_expansion(files_df.select("path"), ["path"])
    return paths_df.mapInArrow(read_partition, "path string, content binary")


def write_files(files_df: DataFrame, folder: str, only_existing: bool = False) -> None:
    """Write each ``content`` (text or bytes) to its ``path`` under ``folder``.

    Null content is written as empty, and consecutive rows with the same path are concatenated into
    one file. Writes are atomic and overwrite any existing file, so tasks and whole runs are safe to
    retry. If ``only_existing`` is set, no new files are created.
    """
    files_df = files_df.select(
        "path", coalesce(col("content").cast("binary"), lit(b""))
    )
    uri = get_direct_uri(files_df.sparkSession, folder)
    if uri is None:
        return spark_files.write(
            files_df.toDF("path", "content"), folder, only_existing
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for target, rows in groupby(_rows(batches), lambda row: f"{root}/{row[0]}"):
            if not only_existing or file_system.get_file_info(target).is_file:
                _write_file(file_system, target, (content for _, content in rows))
        yield from ()

    files_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def replace_files(
    files_df: DataFrame, owners_df: DataFrame, folder: str, output_type: str
) -> None:
    """Replace the given owners' files of one ``output_type``, such as reports, with ``files_df``.

    The manifest table ``_outputs/<output_type>`` tracks the owner of each file, regardless of its
    path. Files that an owner no longer produces are truncated, so stale content cannot be read,
    no file is ever deleted and untracked files are left untouched. Files are added to the manifest
    before they are written, so the next run also cleans up after an interrupted one.

    Args:
        files_df: ``owner``, ``path`` and ``content``, as for ``write_files``.
        owners_df: every ``owner`` to update, including those with no files in this run.
        folder: the root folder for the files and the manifest.
        output_type: the name of the manifest.
    """
    key = ["owner", "path"]
    schema = "owner string, path string, is_current boolean"
    manifest = create_upsert_table(
        files_df.sparkSession, f"{folder}/_outputs/{output_type}", schema, key
    )
    previous_df = (
        manifest.read().filter("is_current") if manifest.batches.finished() else None
    )
    owner = col("owner").cast("string")
    planned_df = files_df.select(owner, "path").distinct()
    manifest.apply(None, planned_df.withColumn("is_current", lit(True)))
    write_files(files_df, folder)
    if previous_df is not None:
        owned_files_df = lookup_join(
            previous_df, owners_df.select(owner).distinct(), ["owner"], "semi"
        )
        stale_df = materialise(owned_files_df.join(planned_df, key, "anti"))
        write_files(stale_df.withColumn("content", lit("")), folder, only_existing=True)
        manifest.apply(None, stale_df.withColumn("is_current", lit(False)))


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert the Spark path ``location`` to the equivalent PyArrow URI."""
    scheme, _, rest = qualify_path(spark, location).partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


@contextmanager
def whole_file(file_system: FileSystem, target: str) -> Iterator[pa.NativeFile]:
    """Yield a stream that writes ``target`` atomically, via a temporary file moved on success."""
    folder = posixpath.dirname(target)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
        yield stream
    file_system.move(temp_path, target)


def get_direct_uri(spark: SparkSession, folder: str) -> str | None:
    """Return the PyArrow URI of ``folder``, or None if direct access is disabled or unavailable."""
    if spark.conf.get(DIRECT_FILES_KEY, "true").lower() != "true":
        return None
    uri = to_arrow_uri(spark, folder)
    try:
        file_system, path = FileSystem.from_uri(uri)
        file_system.get_file_info(path)
    except (OSError, pa.ArrowException):
        return None
    return uri


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(v.as_py() for v in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _write_file(file_system: FileSystem, target: str, chunks: Iterable[bytes]) -> None:
    with whole_file(file_system, target) as stream:
        for chunk in chunks:
            stream.write(chunk)
