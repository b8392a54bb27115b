"""Materialise documents once in small blocks, for operators that make multiple passes over them.

A block is a few megabytes of consecutive rows. The table is bucketed by block, so intermediate
results are shuffled to the documents and the documents themselves are never shuffled. Blocks are
assigned by size alone, so no id, source or duplicate cluster can cause skew.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from gradeloom.llm.arrays import distinct_rows, concat_ranges, run_bounds
from gradeloom.llm.tables import (
    shuffle_partitions,
    materialize_bucketed,
    make_arrow_table_builder,
)
from gradeloom.llm.texts import BATCH_BYTES, Texts, slice_by_bytes
from gradeloom.operators.skew import repartition_for_expansion

BLOCK_BYTES_CONF = "spark.gradeloom.llm.blockBytes"

_KEYS_PER_SHARD = 2_000_000
_MIN_KEYS_PER_ROW = 16
_REQUEST_SCHEMA = "shard int, block long, first long, keys binary, counts binary"
_REPLY_SCHEMA = "block long, first long, counts binary"
_COUNT_DTYPE = np.dtype(np.uint32)

_Selector = Callable[[Texts], tuple[np.ndarray, Any]]


@dataclass(frozen=True)
class Block:
    """A task's view of one block: its ordered rows and the ``inbox`` rows cogrouped with it."""

    id: int
    rows: pa.Table
    content: str
    inbox: pa.Table | None

    def texts(self) -> Texts:
        return Texts.of(self.rows[self.content])

    def received(self, *columns: str) -> list[np.ndarray]:
        return [self.inbox[name].to_numpy() for name in columns]


@dataclass(frozen=True)
class Blocks:
    """Materialised ``rows`` with a unique ``row_id``, a ``block`` id and a ``content`` column."""

    rows: DataFrame
    content: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        content_column: str,
        converter: Callable[[], Callable[[pa.Array], pa.Array]] | None = None,
    ) -> "Blocks":
        """Materialise ``df`` in blocks sized by the string or binary ``content_column``.

        Args:
            converter: factory, called once per task, for a function that converts the content to
                the binary values to store instead. Converting here avoids a second Python worker
                per core.
        """
        max_block_bytes = _get_block_bytes(df)
        numbered = df.withColumns(
            {
                "row_id": monotonically_increasing_id(),
                "row_bytes": octet_length(content_column),
            }
        )

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            convert = converter() if converter else lambda values: values
            for batch in batches:
                content_index = batch.column_names.index(content_column)
                for row_slice in slice_by_bytes(batch[content_column], max_block_bytes):
                    block = batch[row_slice].set_column(
                        content_index,
                        content_column,
                        convert(batch[content_column][row_slice]),
                    )
                    yield block.append_column(
                        "block", pa.repeat(block["row_id"][0], len(block))
                    )

        stored_content = (
            col(content_column).cast("binary") if converter else col(content_column)
        )
        schema = numbered.withColumns(
            {content_column: stored_content, "block": col("row_id")}
        ).schema
        return cls(
            materialize_bucketed(numbered.mapInArrow(assign_blocks, schema), "block"),
            content_column,
        )

    @classmethod
    def parted_by(cls, df: DataFrame, content_column: str, block: str) -> "Blocks":
        """Materialise rows that the ``block`` column already partitions into bounded-size blocks."""
        added_columns = {
            "block": col(block),
            "row_id": monotonically_increasing_id(),
            "row_bytes": octet_length(content_column),
        }
        return cls(
            materialize_bucketed(df.withColumns(added_columns), "block"), content_column
        )

    def map(
        self,
        func: Callable[[Block], Mapping],
        schema: str,
        inbox: DataFrame | None = None,
        input_columns: Sequence[str] = (),
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``func`` to each block. It must return one array per ``schema`` column, by name.

        Args:
            inbox: rows to cogroup with the blocks on their ``block`` column.
            input_columns: the columns that ``func`` reads in addition to the content.
            carry: passthrough columns to prepend to the result. The result must then have one row
                per input row, or include a ``row`` array with each output row's input row index.
        """
        return self._apply(
            func,
            StructType.fromDDL(schema),
            inbox,
            [self.content, *input_columns],
            carry,
        )

    def attach(self, results: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Left-join the ``carry`` columns to at most one result per ``block`` and ``row_id``."""

        def join_results(block: Block) -> Mapping:
            match_indices = pc.index_in(
                block.rows["row_id"], block.inbox["row_id"].combine_chunks()
            )
            return {
                name: block.inbox[name].take(match_indices)
                for name in block.inbox.column_names
            }

        return self._apply(
            join_results, results.schema.toNullable(), results, [], carry
        )

    def with_counts(
        self,
        select: _Selector,
        then: Callable[[Block, Any, np.ndarray], Mapping],
        schema: str,
        bytes_per_key: float,
        input_columns: Sequence[str] = (),
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Count keys across all blocks, then process each block with the global counts of its keys.

        Each block sends its distinct keys once, packed into one row per shard (key range), and
        receives the totals in the same order. Positions are never shuffled, and even a hot key costs
        only one entry per block. Counts saturate at 2^32 - 1. If there are so many shards that the
        packed rows would be nearly empty, a two-stage aggregation is used (``_by_relays``).

        Keys with two hashes are counted exactly. For single-hash keys, only the shard and half of
        the hash are sent, which is accurate enough for a filter: about one count in 2,000 is
        overestimated, equally for all occurrences of the key.

        Args:
            select: returns a block's keys, as a matrix with one or two 64-bit hashes per row, and
                any extra state that ``then`` needs. It runs twice and must be deterministic.
            then: like ``func`` in ``map``, but also receives the extra state and each key's count.
            bytes_per_key: estimated content bytes per key, used to choose the number of shards.
        """
        n_shards = self._shards_for(self._n_bytes() / bytes_per_key)
        if n_shards * _MIN_KEYS_PER_ROW > _get_block_bytes(self.rows) / bytes_per_key:
            replies = self._by_relays(select, math.isqrt(n_shards) + 1)
        else:
            build_requests = partial(
                _build_block_requests,
                select=select,
                n_shards=n_shards,
                is_last_hop=True,
            )
            replies = _aggregate_requests(self.map(build_requests, _REQUEST_SCHEMA))
        return self.map(
            partial(_apply_with_counts, select=select, then=then),
            schema,
            replies,
            input_columns,
            carry,
        )

    def _by_relays(self, select: _Selector, fan_out: int) -> DataFrame:
        """Compute the blocks' replies in two hops, each fanning out to ``fan_out`` shards.

        A relay pre-aggregates the requests from a subset of blocks for one coarse shard, then
        requests the totals as a block would. This keeps the packed rows dense, and no task receives
        a hot key from every block.
        """
        build_requests = partial(
            _build_block_requests, select=select, n_shards=fan_out, is_last_hop=False
        )
        relay_id = col("shard").cast("long") * fan_out + pmod(
            xxhash64("block"), lit(fan_out)
        )
        block_requests = repartition_for_expansion(
            self.map(build_requests, _REQUEST_SCHEMA).withColumn("relay", relay_id),
            ["relay"],
        )
        requests_by_relay = materialize_bucketed(block_requests, "relay").groupBy(
            "relay"
        )
        to_request_table = make_arrow_table_builder(_REQUEST_SCHEMA)
        to_reply_table = make_arrow_table_builder(_REPLY_SCHEMA)

        def merge_requests(requests):
            keys, inverse, counts, _ = _unpack_requests(requests)
            sender_id = requests["relay"][0].as_py()
            partial_counts = np.bincount(inverse, counts)
            return to_request_table(
                _build_requests(
                    sender_id, keys, partial_counts, fan_out**2, is_last_hop=True
                )
            )

        def forward_replies(requests, replies):
            keys, inverse, _, bounds = _unpack_requests(requests)
            return to_reply_table(
                _build_replies(requests, _totals(replies, len(keys))[inverse], bounds)
            )

        replies = _aggregate_requests(
            requests_by_relay.applyInArrow(merge_requests, _REQUEST_SCHEMA)
        )
        return requests_by_relay.cogroup(replies.groupBy("block")).applyInArrow(
            forward_replies, _REPLY_SCHEMA
        )

    def _n_bytes(self) -> int:
        return self.rows.agg(F.sum("row_bytes")).first()[0] or 0

    def _shards_for(self, n_keys: float) -> int:
        """Return a shard count that divides evenly among tasks and fits each shard in memory."""
        n_tasks = shuffle_partitions(self.rows.sparkSession)
        return n_tasks * (1 + int(n_keys / _KEYS_PER_SHARD / n_tasks))

    def _apply(
        self,
        func: Callable[[Block], Mapping],
        result_schema: StructType,
        inbox: DataFrame | None,
        input_columns: Sequence[str],
        carry: Sequence[str],
    ) -> DataFrame:
        schema = StructType(
            [*(self.rows.schema[name] for name in carry), *result_schema]
        )
        to_table = make_arrow_table_builder(schema)
        content_column = self.content

        def process_block(rows, inbox_rows):
            rows = rows.sort_by("row_id")
            arrays = func(
                Block(rows["block"][0].as_py(), rows, content_column, inbox_rows)
            )
            passthrough = (
                rows.select(carry).take(arrays["row"]) if "row" in arrays else rows
            )
            return to_table({**{name: passthrough[name] for name in carry}, **arrays})

        required_columns = dict.fromkeys(["block", "row_id", *input_columns, *carry])
        grouped = self.rows.select(*required_columns).groupBy("block")
        if inbox is None:
            return grouped.applyInArrow(lambda rows: process_block(rows, None), schema)
        return grouped.cogroup(inbox.groupBy("block")).applyInArrow(
            process_block, schema
        )


def _get_block_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_BYTES_CONF, str(BATCH_BYTES)))


def _build_block_requests(
    block: Block, select: _Selector, n_shards: int, is_last_hop: bool
) -> Mapping:
    keys, inverse = distinct_rows(select(block.texts())[0])
    return _build_requests(block.id, keys, np.bincount(inverse), n_shards, is_last_hop)


def _build_requests(
    sender_id: int,
    keys: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
    is_last_hop: bool,
) -> Mapping:
    shards = (keys[:, 0] >> 32) * n_shards >> 32
    bounds = run_bounds(shards)
    truncate_keys = is_last_hop and keys.shape[1] == 1
    return {
        "shard": shards[bounds[:-1]],
        "block": np.full(len(bounds) - 1, sender_id),
        "first": bounds[:-1],
        "keys": _pack_runs(keys.astype(np.uint32) if truncate_keys else keys, bounds),
        "counts": _pack_runs(_clip_counts(counts), bounds),
    }


def _unpack_requests(requests: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, each entry's inverse index and count, and the request bounds."""
    packed = Texts.of(requests["counts"])
    counts = packed.data.view(_COUNT_DTYPE)
    bounds = packed.bounds // _COUNT_DTYPE.itemsize
    keys = Texts.of(requests["keys"]).data.reshape(len(counts), -1)
    return *distinct_rows(keys.view(f"u{min(8, keys.shape[1])}")), counts, bounds


def _aggregate_requests(requests: DataFrame) -> DataFrame:
    """Sum the counts per key within each shard, and reply to each request with its totals."""
    to_reply_table = make_arrow_table_builder(_REPLY_SCHEMA)

    def aggregate_shard(shard_requests):
        _, inverse, counts, bounds = _unpack_requests(shard_requests)
        return to_reply_table(
            _build_replies(
                shard_requests, np.bincount(inverse, counts)[inverse], bounds
            )
        )

    partitioned = requests.repartitionById(
        shuffle_partitions(requests.sparkSession), "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(aggregate_shard, _REPLY_SCHEMA)


def _build_replies(
    requests: pa.Table, totals: np.ndarray, bounds: np.ndarray
) -> Mapping:
    """Pack each request's slice of ``totals``, skipping requests whose keys all occur only once."""
    totals = _clip_counts(totals)
    has_duplicates = np.maximum.reduceat(totals, bounds[:-1]) > 1
    return {
        "block": requests["block"].filter(has_duplicates),
        "first": requests["first"].filter(has_duplicates),
        "counts": _pack_runs(totals, bounds).filter(has_duplicates),
    }


def _apply_with_counts(block: Block, select: _Selector, then: Callable) -> Mapping:
    keys, state = select(block.texts())
    keys, inverse = distinct_rows(keys)
    return then(block, state, _totals(block.inbox, len(keys))[inverse])


def _totals(replies: pa.Table, n_keys: int) -> np.ndarray:
    """Return the global count of each key a sender requested, defaulting to 1 without a reply."""
    packed = Texts.of(replies["counts"])
    totals = np.ones(n_keys, _COUNT_DTYPE)
    lengths = np.diff(packed.bounds) // _COUNT_DTYPE.itemsize
    totals[concat_ranges(replies["first"].to_numpy(), lengths)] = packed.data.view(
        _COUNT_DTYPE
    )
    return totals


def _clip_counts(values: np.ndarray) -> np.ndarray:
    return values.clip(max=np.iinfo(_COUNT_DTYPE).max).astype(_COUNT_DTYPE)


def _pack_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialise each run of rows in ``values`` as one binary value."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    return Texts(values.ravel().view(np.uint8), bounds * row_bytes).to_arrow()
