"""Start streaming queries and apply their output to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import StreamingQuery

from gradeloom.sources.batches import KeyedTable
from gradeloom.workspace import short_lived_scratch

# State is never evicted, so keep it on disk in RocksDB rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to ``process_batch``, checkpointing under ``folder``.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running. Without one it
    processes all available data and stops, then resumes from the checkpoint when restarted.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_default_conf(stream.sparkSession, _STATE_STORE_CONF):
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(short_lived_scratch()(process_batch))
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def apply_state_changes(
    table: KeyedTable, changed: DataFrame, batch_no: int, merge: bool = False
) -> None:
    """Apply one micro-batch of a stateful query's output to ``table``.

    Spark commits state only if the batch is executed. A replayed batch that the table already
    contains must therefore still run, so it is written to the ``noop`` sink.
    """
    if table.has(str(batch_no)):
        changed.write.format("noop").mode("append").save()
    else:
        table.apply(str(batch_no), changed, merge)


def batch_stamp() -> Column:
    """Return the micro-batch timestamp, which differs between batches and is stable on replay.

    Storing it with each state entry identifies the entries added by the current batch, so a query
    can emit deltas (new values minus old values) without a lookup.
    """
    return unix_millis(current_timestamp())


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set in the session. Queries copy them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
