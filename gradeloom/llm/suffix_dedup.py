"""Remove every occurrence of the duplicate byte strings found by the ``repeats`` module."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradeloom.llm.arrays import merge_spans, find_segment_indices
from gradeloom.llm.blocks import Block, Blocks
from gradeloom.llm.excerpts import build_spans, map_to_source_positions
from gradeloom.llm.repeats import Repeats, find_repeats
from gradeloom.llm.tables import OperatorInput

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_bytes(
    docs: DataFrame,
    min_length: int = 200,
    bucket_rows: int = 1024,
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte in a substring of ``min_length`` bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within one document, and
    substrings are matched against the original input. Matches never cross document boundaries.
    Null is treated as empty, and duplicate rows lose their entire text if it is long enough.
    ``bucket_rows`` limits the work per task and does not affect the result. Each text is processed
    whole regardless of length, using about 50 times its size in memory, or 200 times if it consists
    of one short repeating pattern. Empty input returns no rows.

    Returns:
        One row per input row: the passthrough columns, ``n_bytes``, ``n_removed``, ``spans`` (the
        maximal removed ranges, as byte offsets) and ``kept``. ``kept`` is binary because a removal
        may split a multi-byte character.
    """
    source = OperatorInput(docs, carry, ["n_bytes", "n_removed", "spans", "kept"])
    blocks = Blocks.of(source.select(text_col), source.hidden(text_col))
    spans = find_repeats(blocks, min_length, bucket_rows, _repeats_to_spans, unite=True)
    return source.result(blocks.map(_cut, _RESULT_SCHEMA, spans, carry=source.carried))


def _repeats_to_spans(repeats: Repeats) -> Mapping:
    max_lengths = np.zeros(len(repeats.texts.data), np.int64)
    np.maximum.at(
        max_lengths, repeats.positions, np.repeat(repeats.lengths, repeats.sizes)
    )
    positions = np.flatnonzero(max_lengths)
    return build_spans(
        *map_to_source_positions(repeats.excerpts, repeats.texts, positions),
        max_lengths[positions]
    )


def _cut(block: Block) -> Mapping:
    texts = block.texts()
    starts, ends = block.received("start", "end")
    doc_indices, starts, ends = merge_spans(
        find_segment_indices(starts, texts.bounds), starts, ends
    )
    kept_texts = texts.without(starts, ends)
    spans = pa.StructArray.from_arrays(
        [starts - texts.bounds[doc_indices], ends - texts.bounds[doc_indices]],
        ["start", "end"],
    )
    return {
        "n_bytes": np.diff(texts.bounds),
        "n_removed": np.diff(texts.bounds - kept_texts.bounds),
        "spans": pa.ListArray.from_arrays(np.searchsorted(starts, texts.bounds), spans),
        "kept": kept_texts.to_arrow(),
    }
