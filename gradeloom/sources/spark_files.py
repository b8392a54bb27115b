"""Named files through Spark's own reader and writer, for any file system that Spark can open.

Tasks read and write the bytes. The driver handles the names, as it does for every table: it tells
the reader which files to take, and renames the files that the writer has committed.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    substr,
    substring,
)

from gradeloom.workspace import (
    get_fs_and_path,
    materialise,
    qualify_path,
    delete_materialised,
    create_scratch_folder,
)

_PAGE = 10_000
_MAX_THREADS = 16
# Spark's reader skips files whose names start with one of these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
_COPY_PREFIX = "copy"


def paginate(items: Iterable, size: int) -> Iterator[list]:
    """Lazily split ``items`` into lists of at most ``size``, loading one page at a time."""
    items = iter(items)
    return iter(lambda: list(islice(items, size)), [])


def read(paths: DataFrame, folder: str) -> DataFrame:
    """Implement ``files.read_files`` with the ``binaryFile`` data source.

    The source returns no row for an empty file, so those rows are added separately. Hidden files
    are first copied to the shared scratch folder under names that the source accepts.
    """
    spark = paths.sparkSession
    scratch_folder = create_scratch_folder(paths.sparkSession)
    (fs, root), (scratch_fs, scratch_root) = get_fs_and_path(
        spark, folder
    ), get_fs_and_path(spark, scratch_folder)
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy

    def classify_and_stage(path: str) -> tuple[str, str]:
        source, (parent, name) = root.suffix(f"/{path}"), posixpath.split(path)
        if not fs.exists(source):
            return "gone", path
        if fs.getFileStatus(source).getLen() == 0:
            return "empty", path
        if not name.startswith(_HIDDEN_PREFIXES):
            return "plain", path
        visible_path = posixpath.join(parent, _COPY_PREFIX + name)
        target = scratch_root.suffix(f"/{visible_path}")
        copy(fs, source, scratch_fs, target, False, fs.getConf())
        return "copied", visible_path

    original_path = regexp_replace("path", rf"(^|/){_COPY_PREFIX}([^/]*)\z", "$1$2")
    dfs = [_read_binary_files(spark, folder, [])]
    for page in _map_concurrently(paths, classify_and_stage):
        kinds = ("plain", "copied", "empty")
        plain_paths, copied_paths, empty_paths = (
            [path for path_kind, path in page if path_kind == kind] for kind in kinds
        )
        dfs.append(_read_binary_files(spark, folder, plain_paths))
        if copied_paths:
            dfs.append(
                _read_binary_files(spark, scratch_folder, copied_paths).withColumn(
                    "path", original_path
                )
            )
        if empty_paths:
            dfs.append(
                spark.createDataFrame(
                    [(path, b"") for path in empty_paths], dfs[0].schema
                )
            )
    return reduce(DataFrame.union, dfs)


def write(pieces: DataFrame, folder: str, only_existing: bool) -> None:
    """Implement ``files.write_files`` with the text writer and Spark's commit protocol.

    Each file is committed as a partition of a staging folder, then renamed to its target path. The
    writer appends a line separator to every value, so the file's last byte is used as the separator.
    """
    spark = pieces.sparkSession
    content = col("content")
    files = materialise(
        pieces.withColumn("place", monotonically_increasing_id())
        .groupBy("path")
        .agg(expr("listagg(content) WITHIN GROUP (ORDER BY place)").alias("content"))
        .withColumns({"file": md5("path"), "ending": F.hex(substring(content, -1, 1))})
    )
    without_last_byte = (
        content.substr(lit(1), octet_length(content) - 1).cast("string").alias("text")
    )
    (fs, root), hadoop = get_fs_and_path(spark, folder), spark._jvm.org.apache.hadoop.fs
    rename = hadoop.FileUtil.rename
    rename_options = hadoop.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename_options, 1)
    overwrite[0] = rename_options.OVERWRITE
    staging = root.suffix(f"/_staging-{uuid.uuid4().hex}")

    def publish_file(path: str, path_hash: str, last_byte_hex: str) -> None:
        target = root.suffix(f"/{path}")
        partition = staging.suffix(f"/{last_byte_hex}/file={path_hash}")
        if only_existing and not fs.exists(target):
            return
        if not last_byte_hex:
            return fs.create(target, True).close()
        (part_file,) = fs.listStatus(partition)
        fs.mkdirs(target.getParent())
        rename(fs, part_file.getPath(), target, overwrite)

    fs.mkdirs(staging)
    try:
        for (last_byte_hex,) in (
            files.filter("ending != ''").select("ending").distinct().collect()
        ):
            text_df = files.filter(col("ending") == last_byte_hex).select(
                "file", without_last_byte
            )
            writer = text_df.write.partitionBy("file").option("encoding", "ISO-8859-1")
            writer.text(
                f"{staging.toString()}/{last_byte_hex}",
                "none",
                lineSep=chr(int(last_byte_hex, 16)),
            )
        for _ in _map_concurrently(
            files.select("path", "file", "ending"), publish_file
        ):
            pass
    finally:
        fs.delete(staging, True)
        delete_materialised(files)


def _map_concurrently(df: DataFrame, action: Callable) -> Iterator[list]:
    """Call ``action`` with each row's values in a driver thread pool, yielding results by page."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        for page in paginate(df.toLocalIterator(), _PAGE):
            yield list(pool.map(action, *zip(*page)))


def _read_binary_files(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    root = qualify_path(spark, folder).rstrip("/")
    # Treat paths as literals, not as glob patterns.
    reader = spark.read.format("binaryFile").options(
        __globPaths__=False, ignoreMissingFiles=True
    )
    files = reader.load([f"{root}/{path}" for path in paths], recursiveFileLookup=True)
    return files.select(substr("path", lit(len(root) + 2)).alias("path"), "content")
