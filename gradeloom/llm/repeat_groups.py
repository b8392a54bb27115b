"""List the maximal repeats of a corpus with all their occurrences, to see what is repeated where.

A bucket's suffix array only covers its excerpts, so long repeats are found as fragments (*pieces*).
A maximal repeat starts with a left-diverse piece (its occurrences differ in the preceding byte) and
ends with a right-diverse one. Within each repeated passage, every substring between such a start
and end is therefore counted as a candidate, and kept if it is both left- and right-diverse.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, sha2, substring, when

from gradeloom.llm.arrays import merge_spans, find_segment_indices
from gradeloom.llm.blocks import Block, Blocks
from gradeloom.llm.excerpts import map_to_source_positions
from gradeloom.llm.repeats import Repeats, find_repeats
from gradeloom.llm.tables import OperatorInput, materialize
from gradeloom.llm.texts import Texts
from gradeloom.operators.skew import lookup_join

_OCCURRENCE_SCHEMA = (
    "block long, position long, length long, piece binary, before int, after int"
)
# ``offset`` is the passage's offset in its document; ``starts`` and ``ends`` are relative to it.
_PASSAGE_SCHEMA = "passage binary, offset long, starts array<long>, ends array<long>"


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 200,
    bucket_rows: int = 1024,
    text_col: str = "text",
    carry: Sequence[str] | None = ("doc_id",),
) -> DataFrame:
    """Find every maximal repeat of at least ``min_length`` bytes.

    These are the repeats that ``remove_duplicate_bytes`` removes. A group contains all occurrences
    of a string that cannot be extended in either direction without losing an occurrence. Null text
    is treated as empty, and duplicate rows count as separate occurrences.

    Runtime is quadratic in the number of repeat boundaries within a passage. The output can be too,
    e.g. for a long run of one byte or for many near-duplicates. If only the repeated byte ranges
    are needed, use the ``spans`` from ``remove_duplicate_bytes``.

    Returns:
        One row per occurrence: the carried columns, ``group_id``, ``n_occurrences``, and ``start``
        and ``length`` in bytes. Documents without repeats produce no rows.
    """
    source = OperatorInput(
        docs, carry, ["group_id", "n_occurrences", "start", "length"]
    )
    blocks = Blocks.of(source.select(text_col), source.hidden(text_col))
    spans = find_repeats(blocks, min_length, bucket_rows, _to_occurrence_spans)
    pieces = materialize(blocks.map(_with_adjacent_bytes, _OCCURRENCE_SCHEMA, spans))
    diversity_aggs = _is_diverse("before").alias("opens"), _is_diverse("after").alias(
        "closes"
    )
    flagged_pieces = lookup_join(
        pieces, pieces.groupBy("piece").agg(*diversity_aggs), ["piece"]
    )
    passages = blocks.map(
        partial(_find_repeated_passages, min_length=min_length),
        _PASSAGE_SCHEMA,
        materialize(
            flagged_pieces.select("block", "position", "length", "opens", "closes")
        ),
        carry=source.carried,
    )
    candidates = materialize(
        _enumerate_substrings(passages, min_length, source.carried)
    )
    groups = (
        candidates.groupBy("group_id")
        .agg(count("*").alias("n_occurrences"), *diversity_aggs)
        .filter("n_occurrences > 1 AND opens AND closes")
    )
    return source.result(lookup_join(candidates, groups, ["group_id"]))


def _to_occurrence_spans(repeats: Repeats) -> Mapping:
    block_ids, starts = map_to_source_positions(
        repeats.excerpts, repeats.texts, repeats.positions
    )
    return {
        "block": block_ids,
        "start": starts,
        "end": starts + np.repeat(repeats.lengths, repeats.sizes),
    }


def _with_adjacent_bytes(block: Block) -> Mapping:
    """Return the block's occurrences with a 128-bit content hash (``piece``) and adjacent bytes.

    ``before`` and ``after`` are null at document boundaries.
    """
    texts, (starts, ends) = block.texts(), block.received("start", "end")
    doc_idx = find_segment_indices(starts, texts.bounds)
    hashes = np.column_stack([texts.hashes(starts, ends, seed) for seed in (1, 2)])
    return {
        "block": block.inbox["block"],
        "position": starts,
        "length": ends - starts,
        "piece": Texts(
            hashes.ravel().view(np.uint8), 16 * np.arange(len(hashes) + 1)
        ).to_arrow(),
        "before": pa.array(
            texts.data.take(starts - 1), mask=starts == texts.bounds[doc_idx]
        ),
        "after": pa.array(
            texts.data.take(ends, mode="clip"), mask=ends == texts.bounds[doc_idx + 1]
        ),
    }


def _is_diverse(byte_col: str) -> Column:
    """Build an aggregate that is true if ``byte_col`` has multiple distinct values or any null."""
    return (count(byte_col) < count("*")) | (F.min(byte_col) != F.max(byte_col))


def _find_repeated_passages(block: Block, min_length: int) -> Mapping:
    """Find the maximal spans in which every substring of ``min_length`` bytes is repeated."""
    texts = block.texts()
    first_positions, lengths, is_start, is_end = block.received(
        "position", "length", "opens", "closes"
    )
    last_positions = first_positions + lengths - min_length
    doc_idx, starts, stops = merge_spans(
        find_segment_indices(first_positions, texts.bounds),
        first_positions,
        last_positions + 1,
    )

    def group_by_passage(positions: np.ndarray, shift: int) -> pa.Array:
        positions = np.unique(positions)
        bounds = np.append(np.searchsorted(positions, starts), len(positions))
        relative_positions = positions - np.repeat(starts, np.diff(bounds))
        return pa.ListArray.from_arrays(bounds, relative_positions + shift)

    return {
        "row": doc_idx,
        "passage": texts.slices(starts, stops + min_length - 1),
        "offset": starts - texts.bounds[doc_idx],
        "starts": group_by_passage(first_positions[is_start], 0),
        "ends": group_by_passage(last_positions[is_end], min_length),
    }


def _enumerate_substrings(
    passages: DataFrame, min_length: int, carry_cols: Sequence[str]
) -> DataFrame:
    """Emit each substring between a passage's ``starts`` and ``ends``, with its adjacent bytes.

    Repeats never extend past a passage, so the adjacent bytes are null at passage boundaries.
    """
    passage = col("passage")
    start = col("start")
    end = col("end")
    return (
        passages.withColumn("start", explode("starts"))
        .withColumn("end", explode("ends"))
        .filter(end - start >= min_length)
        .select(
            *carry_cols,
            sha2(passage.substr(start + 1, end - start), 256)
            .substr(1, 32)
            .alias("group_id"),
            when(start > 0, substring(passage, start, 1)).alias("before"),
            when(end < length(passage), substring(passage, end + 1, 1)).alias("after"),
            (end - start).alias("length"),
            (start + col("offset")).alias("start"),
        )
    )
