"""Helpers for wrapping operator input, materializing DataFrames and building Arrow output."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeloom.workspace import create_scratch_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS = 100_000
# Zstd compresses text about a third better than Snappy. Small row groups limit reader memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
}


class OperatorInput:
    """An operator's input, with columns renamed by position to avoid clashing with working columns.

    Args:
        df: the input DataFrame.
        carry: the columns to pass through to the result; None for all.
        output_columns: the columns the operator adds, replacing input columns of the same name.
    """

    def __init__(
        self, df: DataFrame, carry: Sequence[str] | None, output_columns: Sequence[str]
    ):
        self._names = {f"input_{index}": name for index, name in enumerate(df.columns)}
        self._rows = df.toDF(*self._names)
        self._produced = output_columns
        requested_names = (
            self._names if carry is None else [self.hidden(name) for name in carry]
        )
        replaced_names = {name.lower() for name in output_columns}
        self.carried = [
            name
            for name in requested_names
            if self._names[name].lower() not in replaced_names
        ]

    def hidden(self, name: str) -> str:
        """Return the internal positional name of an input column."""
        for internal_name, original_name in self._names.items():
            if original_name == name:
                return internal_name
        raise ValueError(f"no column {name!r} among {list(self._names.values())}")

    def __getitem__(self, name: str) -> Column:
        return col(self.hidden(name))

    def select(self, *input_columns: str, **working_columns: Column) -> DataFrame:
        """Select the passthrough and given input columns by internal name, plus working columns."""
        names = dict.fromkeys([*self.carried, *map(self.hidden, input_columns)])
        return self._rows.select(
            *names, *(column.alias(name) for name, column in working_columns.items())
        )

    def result(self, df: DataFrame) -> DataFrame:
        """Select the passthrough columns under their original names, then the output columns."""
        restored_columns = [col(name).alias(self._names[name]) for name in self.carried]
        return df.select(*restored_columns, *map(column_named, self._produced))


def column_named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch folder, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    folder = folder or create_scratch_folder(df.sparkSession)
    with _shuffle_cleanup_enabled(spark):
        df.write.mode("append").options(**_PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed so that grouping or joining on ``key`` avoids a shuffle.

    Spark only supports bucketing for catalog tables, so this creates an external table and drops it
    immediately. Its files and the returned DataFrame remain usable.
    """
    spark = df.sparkSession
    table_name = f"gradeloom_scratch_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").options(
        path=create_scratch_folder(spark), **_PARQUET_OPTIONS
    )
    with _shuffle_cleanup_enabled(spark):
        writer.bucketBy(min(shuffle_partitions(spark), _MAX_BUCKETS), key).saveAsTable(
            table_name
        )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, which otherwise waits for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def make_arrow_table_builder(schema: StructType | str) -> Callable[[Mapping], pa.Table]:
    """Return a function for tasks to convert named arrays to an Arrow table with this schema."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda arrays: pa.table(
        {name: arrays[name] for name in arrow_schema.names}
    ).cast(arrow_schema)
