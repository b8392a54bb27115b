"""Append-only Parquet tables: updates add folders and never rewrite or delete existing ones.

Spark writes each batch to its own folder, which is committed only once its marker file exists. An
interrupted job therefore exposes no partial data to readers, even if the batch spans several
tables, and a rerun can tell which batches are committed. Each table supports a single writer and
one concurrent compaction.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gradeloom.operators.skew import get_latest_records
from gradeloom.workspace import list_folder, read_text_file, write_note

COMPACTION = "compaction"


@dataclass(frozen=True)
class CommitLog:
    """Commit markers stored in ``folder/_finished``.

    Each marker is named ``<number>-<batch>-<random>``, matching its data folder. A compaction
    marker lists the folders it replaces; all other markers are empty.
    """

    spark: SparkSession
    folder: str

    def finished(self) -> list[str]:
        """Return the names of all committed folders, oldest first."""
        return list_folder(self.spark, f"{self.folder}/_finished")

    def has(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` has been committed."""
        return batch_id in map(_parse_batch_id, self.finished())

    def current(self) -> list[str]:
        """Return the names of the committed folders that no compaction has replaced."""
        names = self.finished()
        compaction_markers = [
            self._marker(name) for name in names if _parse_batch_id(name) == COMPACTION
        ]
        replaced = [
            read_text_file(self.spark, marker).splitlines()
            for marker in compaction_markers
        ]
        return sorted(set(names).difference(*replaced))

    @contextmanager
    def writing(
        self, batch_id: str | None, replaces: Sequence[str] = ()
    ) -> Iterator[tuple[int, str]]:
        """Yield a new folder's sequence number and name, and commit it if the block succeeds."""
        sequence_number = len(self.finished()) + 1
        name = f"{sequence_number:010d}-{batch_id or ''}-{uuid.uuid4().hex[:12]}"
        yield sequence_number, name
        write_note(self.spark, self._marker(name), "\n".join(replaces))

    def _marker(self, name: str) -> str:
        return f"{self.folder}/_finished/{name}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, to which each batch is applied exactly once.

    Rows with the same key are merged at read time, so write cost depends only on the batch size.
    If the schema has an ``applied_as`` column, it is populated with the batch's sequence number.
    """

    batches: CommitLog
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def has(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` has been applied."""
        return self.batches.has(batch_id)

    def apply(self, batch_id: str | None, df: DataFrame, merge: bool = False) -> None:
        """Append ``df`` to the table, unless ``batch_id`` is given and has already been applied.

        Set ``merge`` if the batch has many rows per key, to merge them into one before writing.
        """
        if batch_id and self.has(batch_id):
            return
        with self.batches.writing(batch_id) as (sequence_number, name):
            # The union rebinds a streaming micro-batch to our session, which has AQE enabled.
            empty_df = self._rows([])
            df = empty_df.union(
                df.withColumn("applied_as", lit(sequence_number)).to(empty_df.schema)
            )
            (self.merge(df) if merge else df).write.parquet(self._path(name))

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches."""
        return self.merge(self._rows(self.batches.current()))

    def compact(self) -> None:
        """Write the merged rows to a single folder that supersedes the current folders."""
        names = self.batches.current()
        if len(names) > 1:
            with self.batches.writing(COMPACTION, names) as (_, name):
                self.merge(self._rows(names)).write.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.batches.folder}/{name}"

    def _rows(self, names: list[str]) -> DataFrame:
        return self.batches.spark.read.schema(self.schema).parquet(
            *map(self._path, names)
        )


def create_upsert_table(
    spark: SparkSession,
    folder: str,
    schema: str,
    key: Sequence[str],
    version: str | None = None,
) -> KeyedTable:
    """Create a table that keeps the row with the highest ``version`` per key (default: latest)."""
    if version is None:
        schema, version = f"{schema}, applied_as int", "applied_as"
    return KeyedTable(
        CommitLog(spark, folder),
        schema,
        lambda df: get_latest_records(df, key, version),
    )


def create_counter_table(
    spark: SparkSession, folder: str, schema: str, key: Sequence[str]
) -> KeyedTable:
    """Create a table that sums every non-key column per key."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in key]
        return df.groupBy(*key).agg(*sums)

    return KeyedTable(CommitLog(spark, folder), schema, sum_by_key)


def _parse_batch_id(name: str) -> str:
    return name.partition("-")[2].rpartition("-")[0]
