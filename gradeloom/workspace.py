"""Utilities for directories and intermediate tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list] = ContextVar("made_in_block")
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradeloom-"))
    return sc.getCheckpointDir()


def new_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root. Data written there is not cleaned up."""
    return f"{get_shared_root(spark)}/gradeloom/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory for intermediate data, deleted when the application exits."""
    folder = new_unique_path(spark, "scratch")
    fs, path = get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scoped_scratch_folders.get([]).append((fs, path))
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch directories created inside this context when it exits.

    Intended for long-running applications. DataFrames created inside the context must not be
    used after it exits.
    """
    created_folders = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for fs, path in created_folders:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialise(rows: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column
    pruning, and Spark picks join strategies from the table's actual size. Set ``rows_per_file``
    for highly compressible data, where a single task would otherwise read too many rows.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").option("maxRecordsPerFile", rows_per_file or 0).parquet(
        folder
    )
    materialised_df = spark.read.schema(rows.schema).parquet(folder)
    _scratch_folder_by_df[materialised_df] = folder
    return materialised_df


def delete_materialised(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialise``. Do not read them again."""
    for df in dfs:
        fs, path = get_fs_and_path(df.sparkSession, _scratch_folder_by_df.pop(df))
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return the largest known source table size in the plan of ``rows``, without running a job."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return max((size for size in sizes if size < default_size), default=0)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` qualified with the scheme and authority Spark resolves it to."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden entry names in ``folder``, or an empty list if it is missing.

    The listing is not recursive. It is fetched from the JVM as a single string, because one Py4J
    call per entry is too slow for large directories.
    """
    fs, path = get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (line.rpartition("/")[2] for line in listing.splitlines())
    return sorted(name for name in names if not name.startswith("."))


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, path = get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, path = get_fs_and_path(spark, location)
    temp_path = path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session config."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
