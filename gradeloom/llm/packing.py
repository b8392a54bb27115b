"""Pack documents into training sequences, with similar documents next to each other.

Each document's token counts are feature-hashed into a vector and randomly projected to a few
dimensions. Documents are range-sorted along a Hilbert curve through that space, concatenated and
split every ``sequence_length`` tokens, so only the final sequence needs padding. Only keys and
lengths are sorted: the tokens stay in their blocks, and the resulting offsets are sent to them.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from gradeloom.llm.arrays import split_by_size, mix64, concat_ranges
from gradeloom.llm.blocks import Block, Blocks
from gradeloom.llm.hilbert import hilbert_keys
from gradeloom.llm.tables import OperatorInput, materialize
from gradeloom.llm.texts import Texts
from gradeloom.llm.tokens import make_token_packer

_PIECE_COLUMN_TYPES = {
    "start": "long",
    "length": "long",
    "doc_tokens": "long",
    "sequence_id": "long",
    "offset": "long",
    "curve_key": "long",
    "token_ids": "binary",
}
_ID_TYPE = np.dtype("<u4")
_NUM_HASH_FEATURES = 1024
_VECTOR_BATCH_SIZE = 2048


def pack_by_hilbert_curve(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    dimensions: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``sequence_length`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    only ``end_id``. Every row is packed, including duplicates. Ties on the curve key are broken by
    id, nulls first; with unique ids the result does not depend on partitioning. Texts are never
    truncated and need about 50 times their size in memory. Empty input gives empty output.

    Returns:
        One row per piece: ``id_col`` and the carried columns, ``start`` (the token offset within
        the document), ``length``, ``doc_tokens``, ``sequence_id`` (zero-based), ``offset`` within
        that sequence, ``curve_key``, and ``token_ids`` as little-endian uint32 values.
    """
    if sequence_length < 1 or not 2 <= dimensions <= 16:
        raise ValueError("need a positive sequence length and 2 to 16 dimensions")
    source = OperatorInput(
        docs, list(dict.fromkeys([id_col, *carry])), list(_PIECE_COLUMN_TYPES)
    )
    to_tokens, id_type = make_token_packer(tokenizer_path, end_id)
    rows = source.select(id=source[id_col], content=source[text_col].cast("string"))
    blocks = Blocks.of(rows, "content", converter=to_tokens)
    curve_keys = blocks.map(
        partial(_compute_curve_keys, id_type=id_type, dimensions=dimensions),
        "curve_key long, n_tokens long",
        carry=["block", "row_id", "id"],
    )
    pieces = blocks.map(
        partial(_pieces, id_type=id_type, sequence_length=sequence_length),
        ", ".join(
            f"`{name}` {data_type}" for name, data_type in _PIECE_COLUMN_TYPES.items()
        ),
        inbox=_compute_token_offsets(materialize(curve_keys)),
        carry=source.carried,
    )
    return source.result(pieces)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build each sequence's padded ``token_ids``, with ``piece_lengths`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)
    )
    padding = lit(np.array(pad_id, _ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated, sequence_length * _ID_TYPE.itemsize, padding).alias(
                "token_ids"
            ),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def _compute_curve_keys(block: Block, id_type: np.dtype, dimensions: int) -> Mapping:
    tokens = block.texts()
    ids = tokens.data.view(id_type)
    bounds = tokens.bounds // id_type.itemsize
    points = [
        _random_projection(
            ids[bounds[batch.start] : bounds[batch.stop]],
            np.diff(bounds)[batch],
            dimensions,
        )
        for batch in split_by_size(
            np.ones(len(block.rows), np.int64), _VECTOR_BATCH_SIZE
        )
    ]
    # Projections of unit vectors are roughly standard normal. The logistic function approximates
    # the normal CDF, which spreads them evenly over the grid.
    bits = min(16, 63 // dimensions)
    grid_coords = ((1 << bits) - 1) / (1 + np.exp(-1.7 * np.concatenate(points)))
    return {
        "curve_key": hilbert_keys(np.rint(grid_coords), bits),
        "n_tokens": np.diff(bounds),
    }


def _random_projection(
    ids: np.ndarray, lengths: np.ndarray, dimensions: int
) -> np.ndarray:
    """Apply a random-sign projection to the square roots of hashed token frequencies per document."""
    token_to_feature = (
        mix64(np.arange(int(ids.max()) + 1, dtype=np.uint64)) % _NUM_HASH_FEATURES
    ).astype(np.int16)
    flat_indices = np.repeat(np.arange(len(lengths)) * _NUM_HASH_FEATURES, lengths)
    flat_indices += token_to_feature.take(ids)
    counts = np.bincount(
        flat_indices, minlength=len(lengths) * _NUM_HASH_FEATURES
    ).reshape(-1, _NUM_HASH_FEATURES)
    sign_bits = (
        mix64(np.arange(1, _NUM_HASH_FEATURES * dimensions + 1, dtype=np.uint64)) >> 63
    )
    return np.sqrt(counts / lengths[:, None]) @ (2.0 * sign_bits - 1).reshape(
        _NUM_HASH_FEATURES, dimensions
    )


def _compute_token_offsets(curve_keys: DataFrame) -> DataFrame:
    """Compute each document's global token offset with a prefix sum within and across partitions.

    Range partition boundaries come from sampling, so the sorted rows are materialized before
    anything depends on them.
    """
    partitioned = materialize(
        curve_keys.orderBy("curve_key", "id", "row_id")
        .select(
            "block",
            "row_id",
            "curve_key",
            "n_tokens",
            spark_partition_id().alias("range"),
        )
        .mapInArrow(
            _running_total,
            "block long, row_id long, curve_key long, n_tokens long, range int, through long",
        )
    )
    partition_offset = F.sum("total").over(Window.orderBy("range")) - col("total")
    partition_totals = partitioned.groupBy("range").agg(F.max("through").alias("total"))
    position = col("shift") + col("through") - col("n_tokens")
    # One row per shuffle partition is small enough to broadcast.
    return partitioned.join(
        broadcast(partition_totals.select("range", partition_offset.alias("shift"))),
        "range",
    ).select("block", "row_id", "curve_key", position.alias("position"))


def _running_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        lengths = batch["n_tokens"].to_numpy()
        yield batch.append_column("through", pa.array(total + np.cumsum(lengths)))
        total += int(lengths.sum())


def _pieces(block: Block, id_type: np.dtype, sequence_length: int) -> Mapping:
    tokens = block.texts()
    bounds = tokens.bounds // id_type.itemsize
    doc_offsets = block.inbox.sort_by("row_id")
    doc_starts = doc_offsets["position"].to_numpy()
    lengths = np.diff(bounds)
    first_sequence = doc_starts // sequence_length
    n_pieces = (doc_starts + lengths - 1) // sequence_length - first_sequence + 1
    row_idx = np.repeat(np.arange(len(lengths)), n_pieces)
    sequence_ids = concat_ranges(first_sequence, n_pieces)
    piece_starts = np.maximum(sequence_ids * sequence_length, doc_starts[row_idx])
    piece_bounds = np.append(
        bounds[row_idx] + piece_starts - doc_starts[row_idx], bounds[-1]
    )
    token_bytes = tokens.data.view(id_type).astype(_ID_TYPE).view(np.uint8)
    return {
        "row": row_idx,
        "start": piece_starts - doc_starts[row_idx],
        "length": np.diff(piece_bounds),
        "doc_tokens": lengths[row_idx],
        "sequence_id": sequence_ids,
        "offset": piece_starts % sequence_length,
        "curve_key": doc_offsets["curve_key"].take(row_idx),
        "token_ids": Texts(token_bytes, piece_bounds * _ID_TYPE.itemsize).to_arrow(),
    }
