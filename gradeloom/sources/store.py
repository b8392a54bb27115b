"""Storage for the candidate, form, item and response tables. Each exam is replaced as a unit."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gradeloom.functions.arithmetic import coalesce_zero
from gradeloom.model import COLUMNS, EXAM_KEY, ExamTables
from gradeloom.operators.skew import get_latest_records, lookup_join
from gradeloom.session import run_concurrently
from gradeloom.sources.batches import COMPACTION, CommitLog
from gradeloom.workspace import read_text_file, write_note

STORE_BUCKETS_KEY = "spark.gradeloom.storeBuckets"
_DEFAULT_BUCKETS = 8

_VERSION_KEY = [*EXAM_KEY, "load_no"]
_SCHEMAS = {
    table: f"exam_id string, load_no int, {columns}"
    for table, columns in {
        "exams": "upload_id string, cut_pct double",
        **COLUMNS,
    }.items()
}


class ExamStore:
    """Normalised exams in ``folder/<table>/load=<name>/bucket=<n>``. IDs are stored as strings.

    Each load commits all its tables atomically, and readers see every exam as of its latest load,
    even if that load wrote no rows for it. Replacing an exam therefore never rewrites another
    exam's files.

    Exams are hash-partitioned by ID into a fixed number of buckets, so reading one exam scans one
    bucket, and the file count scales with load size rather than with the number of exams. A new
    store reads the bucket count from ``spark.gradeloom.storeBuckets`` and persists it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._loads = CommitLog(spark, folder)

    def has(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return self._loads.has(load)

    def replace(self, tables: ExamTables, load: str | None = None) -> None:
        """Upsert the exams listed in ``tables.exams``, replacing any earlier versions."""
        with self._loads.writing(load) as (load_no, load_name):
            load_columns = {"load_no": lit(load_no)}
            self._write(
                load_name,
                {
                    table: df.withColumns(load_columns)
                    for table, df in vars(tables).items()
                },
            )

    def compact(self) -> None:
        """Rewrite the current rows as a single load. Superseded loads are no longer read."""
        loads = self._loads.current()
        if len(loads) > 1:
            with self._loads.writing(COMPACTION, loads) as (_, load_name):
                self._write(load_name, self._newest(loads))

    def exam_ids(self) -> DataFrame:
        """Return the ``exam_id`` of every stored version, scanning only the narrow exams table."""
        return self._rows("exams", self._loads.current()).select(*EXAM_KEY)

    def read(self, exam_id: str | int | None = None) -> ExamTables:
        """Read the current version of one or all exams, including ``upload_id`` and ``cut_pct``."""
        tables = self._newest(self._loads.current(), exam_id)
        return ExamTables(**{table: df.drop("load_no") for table, df in tables.items()})

    def _newest(
        self, loads: list[str], exam_id: str | int | None = None
    ) -> dict[str, DataFrame]:
        tables = {table: self._rows(table, loads, exam_id) for table in _SCHEMAS}
        if len(loads) < 2:
            return tables
        latest_exams = get_latest_records(tables["exams"], EXAM_KEY, "load_no")
        superseded = (
            tables["exams"]
            .select(*_VERSION_KEY)
            .join(latest_exams, _VERSION_KEY, "anti")
        )
        current_tables = {
            table: lookup_join(tables[table], superseded, _VERSION_KEY, "anti")
            for table in COLUMNS
        }
        return {"exams": latest_exams, **current_tables}

    def _rows(
        self, table: str, loads: list[str], exam_id: str | int | None = None
    ) -> DataFrame:
        root = f"{self._folder}/{table}"
        reader = self.spark.read.schema(f"{_SCHEMAS[table]}, load string, bucket int")
        reader = reader.option("basePath", root) if loads else reader
        df = reader.parquet(*(f"{root}/load={load}" for load in loads))
        if exam_id is not None and loads:
            target_id = lit(str(exam_id))
            df = df.filter(col("bucket") == self._bucket(target_id)).filter(
                df.exam_id == target_id
            )
        return df.drop("load", "bucket")

    def _bucket(self, exam_id: Column) -> Column:
        metadata_path = f"{self._folder}/_buckets"
        if read_text_file(self.spark, metadata_path) is None:
            write_note(
                self.spark,
                metadata_path,
                self.spark.conf.get(STORE_BUCKETS_KEY, str(_DEFAULT_BUCKETS)),
            )
        return pmod(
            xxhash64(exam_id), lit(int(read_text_file(self.spark, metadata_path)))
        ).cast("int")

    def _write(self, load: str, tables: Mapping[str, DataFrame]) -> None:
        """Write a load, rebalancing so small buckets get one file and large ones span many tasks."""
        bucket = self._bucket(col("exam_id"))

        def write_table(table: str) -> None:
            df = tables[table].to(StructType.fromDDL(_SCHEMAS[table]))
            rebalanced_df = df.withColumn("bucket", bucket).hint("rebalance", "bucket")
            writer = rebalanced_df.sortWithinPartitions(
                "bucket", *EXAM_KEY
            ).write.partitionBy("bucket")
            writer.parquet(f"{self._folder}/{table}/load={load}")

        run_concurrently(
            self.spark, *[partial(write_table, table) for table in _SCHEMAS]
        )


def compute_reconciliation_totals(tables: ExamTables) -> DataFrame:
    """Compute row counts and point sums per exam, for reconciling a load with its source."""
    metrics_by_table = {
        "candidates": {"n_candidates": count("*"), "candidate_points": F.sum("points")},
        "forms": {"n_forms": count("*")},
        "items": {"n_items": count("*")},
        "responses": {
            "n_responses": count("*"),
            "n_marked": count_if("marked"),
            "response_points": F.sum("points"),
        },
    }
    exams = tables.exams
    for table, metrics in metrics_by_table.items():
        aggregates = [metric.alias(name) for name, metric in metrics.items()]
        exams = exams.join(
            getattr(tables, table).groupBy(*EXAM_KEY).agg(*aggregates), EXAM_KEY, "left"
        )
    return exams.withColumns(
        {
            name: coalesce_zero(name)
            for names in metrics_by_table.values()
            for name in names
        }
    )
