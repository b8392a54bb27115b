"""Read a folder of CSV exports as an uploads table, from any file system that Spark supports."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gradeloom.operators.skew import repartition_for_expansion
from gradeloom.sources.files import get_direct_uri, read_files
from gradeloom.sources.spark_files import paginate
from gradeloom.workspace import get_fs_and_path, materialise, create_scratch_folder

_LISTING_SCHEMA = "path string, n_bytes bigint, modified_ms bigint"
_LISTED_AT_ONCE = 100_000
_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "n_bytes": pa.int64(), "modified_ms": pa.int64()}
)


def read_export_folder(spark: SparkSession, source: str) -> DataFrame:
    """Read all files that ``list_exports`` finds in ``source`` as uploads."""
    return read_exports(list_exports(spark, source), source)


def list_exports(spark: SparkSession, source: str) -> DataFrame:
    """Recursively list the ``*.csv`` files under ``source``, or ``source`` itself if it is a file.

    Each row has the relative ``path``, size (``n_bytes``) and modification time (``modified_ms``).
    Unlike Spark's built-in listing, this includes empty and hidden files. Executors list subfolders
    in parallel. If they have no direct access, the driver writes the listing to a scratch table one
    page at a time.
    """
    file_system, source_path = get_fs_and_path(spark, source)
    if not file_system.exists(source_path):
        raise FileNotFoundError(source)
    if file_system.getFileStatus(source_path).isDirectory() and (
        uri := get_direct_uri(spark, source)
    ):
        return _list_distributed(spark, uri)
    listing_path = create_scratch_folder(spark)
    for page in paginate(_exports_below(file_system, source_path), _LISTED_AT_ONCE):
        arrow_table = pa.table(
            list(map(pa.array, zip(*page))), ["path", "n_bytes", "modified_ms"]
        )
        spark.createDataFrame(arrow_table, _LISTING_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(listing_path)
    return spark.read.schema(_LISTING_SCHEMA).parquet(listing_path)


def read_exports(listing_df: DataFrame, source: str) -> DataFrame:
    """Read a subset of the ``list_exports`` output as uploads, using each path as the exam id."""
    file_system, source_path = get_fs_and_path(listing_df.sparkSession, source)
    source_path = file_system.makeQualified(source_path)
    root = (
        source_path
        if file_system.getFileStatus(source_path).isDirectory()
        else source_path.getParent()
    )
    return read_files(listing_df, root.toString()).select(
        *(col("path").alias(name) for name in ("upload_id", "exam_id", "file_name")),
        lit(None).cast("timestamp").alias("uploaded_at"),
        lit(None).cast("string").alias("cut_text"),
        lit(None).cast("array<string>").alias("sections"),
        col("content").alias("csv_bytes"),
    )


def _is_export(name: str) -> bool:
    return name.lower().endswith(".csv")


def _list_distributed(spark: SparkSession, uri: str) -> DataFrame:
    """List ``uri`` breadth-first, with one Spark job per level. Folder paths end in a slash."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = (prefix for batch in batches for prefix in batch["path"].to_pylist())
        for page in paginate(_list_entries(uri, prefixes), _LISTED_AT_ONCE):
            yield pa.record_batch(
                list(map(list, zip(*page))), schema=_LISTING_ARROW_SCHEMA
            )

    is_folder = col("path").endswith("/")
    level_dfs = []
    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    while True:
        level_dfs.append(
            materialise(folders_df.mapInArrow(list_folders, _LISTING_SCHEMA))
        )
        subfolders_df = level_dfs[-1].filter(is_folder).select("path")
        if subfolders_df.isEmpty():
            break
        folders_df = repartition_for_expansion(subfolders_df, ["path"])
    files_df = reduce(DataFrame.union, level_dfs).filter(~is_folder)
    return materialise(files_df.hint("rebalance"), _LISTED_AT_ONCE)


def _list_entries(
    uri: str, prefixes: Iterator[str]
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield the exports and subfolders directly under each prefix, relative to ``uri``."""
    file_system, root = FileSystem.from_uri(uri)
    for prefix in prefixes:
        for entry in file_system.get_file_info(FileSelector(f"{root}/{prefix}")):
            if entry.type == FileType.Directory:
                yield f"{prefix}{entry.base_name}/", None, None
            elif entry.is_file and _is_export(entry.base_name):
                yield prefix + entry.base_name, entry.size, entry.mtime_ns // 1_000_000


def _exports_below(
    file_system, path, prefix: str = ""
) -> Iterator[tuple[str, int, int]]:
    is_single_file = not prefix and file_system.getFileStatus(path).isFile()
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if entry.isDirectory():
            yield from _exports_below(file_system, entry.getPath(), f"{prefix}{name}/")
        elif is_single_file or _is_export(name):
            yield prefix + name, entry.getLen(), entry.getModificationTime()
