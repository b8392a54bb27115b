"""Helpers for excerpts: candidate duplicate spans extracted from documents for further checking."""

from collections.abc import Mapping

import numpy as np

from gradeloom.llm.arrays import merge_spans, find_segment_indices
from gradeloom.llm.blocks import Block
from gradeloom.llm.texts import Texts

# ``home`` is the id of the excerpt's source block, and ``origin`` is its byte offset in that block.
EXCERPT_SCHEMA = "home long, origin long, excerpt binary"
LOCATION_COLUMNS = ("home", "origin")
SPAN_SCHEMA = "block long, start long, end long"


def build_excerpts(
    block: Block, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> Mapping:
    """Build ``EXCERPT_SCHEMA`` rows for the given byte spans of a block."""
    block_ids = np.full(len(starts), block.id)
    return {"home": block_ids, "origin": starts, "excerpt": texts.slices(starts, ends)}


def map_to_source_positions(
    excerpts, texts: Texts, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map positions in the ``texts`` of ``EXCERPT_SCHEMA`` rows to source block ids and offsets."""
    row_indices = find_segment_indices(positions, texts.bounds)
    block_ids, offsets = (
        excerpts[name].to_numpy()[row_indices] for name in LOCATION_COLUMNS
    )
    return block_ids, offsets + positions - texts.bounds[row_indices]


def build_spans(
    block_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Mapping:
    """Merge overlapping spans into ``SPAN_SCHEMA`` rows.

    Spans that are only adjacent stay separate, as they may belong to different documents.
    """
    block_ids, starts, inclusive_ends = merge_spans(
        block_ids, starts, starts + lengths - 1
    )
    return {"block": block_ids, "start": starts, "end": inclusive_ends + 1}
