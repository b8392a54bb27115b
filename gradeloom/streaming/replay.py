"""Replay static tables as streams, to run a streaming job over historical data."""

import math

from pyspark.sql import DataFrame

from gradeloom.sources.warehouse import MAX_FILES_PER_BATCH, Warehouse
from gradeloom.workspace import create_scratch_folder

_NUM_BATCHES = 3
_MIN_FILES = 2 * _NUM_BATCHES
_MAX_ROWS_PER_FILE = 300_000


class ReplayWarehouse(Warehouse):
    """A warehouse whose streams replay the existing rows in several micro-batches."""

    def stream(self, table: str, *columns: str) -> DataFrame:
        """Stream a raw table in three micro-batches, or more if it is very large.

        A table with enough files is read in place. A file cannot be split across batches, so a
        table with too few files is first rewritten as smaller files in a scratch folder.
        """
        df = self.raw(table).select(*columns)
        folder = self.path(table)
        if len(df.inputFiles()) < _MIN_FILES:
            folder = create_scratch_folder(self.spark)
            rows_per_file = min(math.ceil(df.count() / _MIN_FILES), _MAX_ROWS_PER_FILE)
            df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
                folder
            )
            df = self.spark.read.schema(df.schema).parquet(folder)
        files_per_batch = min(
            math.ceil(len(df.inputFiles()) / _NUM_BATCHES), MAX_FILES_PER_BATCH
        )
        reader = self.spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(folder)
