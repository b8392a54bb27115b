"""Remove duplicate passages using anchors sampled at the positions of a difference cover.

A difference cover modulo ``v`` is a set of residues such that every residue is the difference of
two members. Wherever two equal windows start, both therefore reach a cover position at the same
offset within ``v`` words, and the short anchors starting there are equal. Only anchors, about
``1 / sqrt(v)`` of all positions, are hashed and counted across the corpus. Each duplicate anchor is
then expanded to the full windows around it, which are compared by 128-bit hash. Hashes are counted
rather than compared pairwise, so a passage that appears in a third of all documents costs no more
per word than any other.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gradeloom.llm.arrays import (
    hash_windows,
    merge_spans,
    find_segment_indices,
    concat_ranges,
)
from gradeloom.llm.blocks import Block, Blocks
from gradeloom.llm.excerpts import (
    EXCERPT_SCHEMA,
    LOCATION_COLUMNS,
    SPAN_SCHEMA,
    build_excerpts,
    build_spans,
    map_to_source_positions,
)
from gradeloom.llm.tables import OperatorInput
from gradeloom.llm.texts import Texts, WordSpans

# Perfect difference sets by modulus: the smallest possible covers (Singer, 1938).
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_BYTES_PER_WORD = 5


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every word in a run of ``window`` consecutive words that also occurs elsewhere.

    All occurrences are removed, including those within one document, and windows are matched
    against the original input. Duplicate rows therefore lose their entire text if it is at least
    one window long. Words must match exactly; whitespace between them may differ. Null texts stay
    null, and texts without duplicates are unchanged. Each text is processed whole regardless of
    length, using about 50 times its size in memory. Empty input returns no rows.

    Returns:
        One row per input row: the passthrough columns, ``kept_text`` (without the removed words
        and their trailing whitespace), ``n_words`` (the input word count) and ``n_removed``.
    """
    source = OperatorInput(docs, carry, ["kept_text", "n_words", "n_removed"])
    return source.result(
        _remove_duplicate_spans(source, window, text_col, source.carried)
    )


def remove_duplicate_passages(
    docs: DataFrame, window: int = 35, text_col: str = "text"
) -> DataFrame:
    """Apply ``remove_repeated_passages`` to the text column and drop the rows it empties."""
    source = OperatorInput(docs, None, ())
    internal_text_col = source.hidden(text_col)
    deduped_df = _remove_duplicate_spans(
        source, window, text_col, [c for c in source.carried if c != internal_text_col]
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return source.result(retained_df.withColumnRenamed("kept_text", internal_text_col))


def _remove_duplicate_spans(
    source: OperatorInput, window: int, text_col: str, carry: Sequence[str]
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    # A longer period needs fewer anchors but shortens them, and short anchors match by chance.
    period = max(v for v in DIFFERENCE_COVERS if 3 * (window - v + 1) >= window)
    anchor_params = {"window": window, "period": period}
    blocks = Blocks.of(source.select(text_col), source.hidden(text_col))
    excerpts = blocks.with_counts(
        partial(_select_anchors, **anchor_params),
        partial(_extract_candidate_excerpts, **anchor_params),
        EXCERPT_SCHEMA,
        bytes_per_key=_BYTES_PER_WORD * period / len(DIFFERENCE_COVERS[period]),
    )
    spans = Blocks.parted_by(excerpts, "excerpt", "home").with_counts(
        partial(_windows, window=window),
        _find_duplicate_spans,
        SPAN_SCHEMA,
        _BYTES_PER_WORD / 2,
        LOCATION_COLUMNS,
    )
    return blocks.map(
        _cut, "kept_text string, n_words long, n_removed long", spans, carry=carry
    )


def _select_anchors(texts: Texts, window: int, period: int):
    words = texts.words()
    anchor_length = window - period + 1
    anchor_starts, text_offsets = _window_starts(words, anchor_length)
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    anchor_starts = anchor_starts[in_cover[text_offsets % period]]
    keys = hash_windows(
        texts.hashes(words.starts, words.ends), anchor_starts, anchor_length
    )
    return keys[:, None], (texts, words, anchor_starts)


def _extract_candidate_excerpts(
    block: Block, found: tuple, counts: np.ndarray, window: int, period: int
) -> Mapping:
    """Build excerpts that contain each window around a duplicate anchor exactly once."""
    texts, words, anchors = found
    anchors = anchors[counts > 1]
    doc_indices = find_segment_indices(anchors, words.bounds)
    min_starts = np.maximum(anchors - period + 1, words.bounds[doc_indices])
    max_starts = np.minimum(anchors, words.bounds[doc_indices + 1] - window)
    has_window = min_starts <= max_starts
    _, min_starts, range_ends = merge_spans(
        doc_indices[has_window], min_starts[has_window], max_starts[has_window] + 1
    )
    return build_excerpts(
        block, texts, words.starts[min_starts], words.ends[range_ends + window - 2]
    )


def _windows(texts: Texts, window: int):
    words = texts.words()
    first_words, _ = _window_starts(words, window)
    hash_halves = [
        hash_windows(texts.hashes(words.starts, words.ends, seed), first_words, window)
        for seed in (1, 2)
    ]
    return np.column_stack(hash_halves), (
        texts,
        words.starts[first_words],
        words.ends[first_words + window - 1],
    )


def _find_duplicate_spans(block: Block, found: tuple, counts: np.ndarray) -> Mapping:
    texts, starts, ends = found
    starts = starts[counts > 1]
    ends = ends[counts > 1]
    return build_spans(
        *map_to_source_positions(block.rows, texts, starts), ends - starts
    )


def _window_starts(words: WordSpans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index of each ``length``-word window, in the batch and in its text."""
    n_windows = np.maximum(np.diff(words.bounds) - length + 1, 0)
    text_offsets = concat_ranges(0, n_windows)
    return text_offsets + np.repeat(words.bounds[:-1], n_windows), text_offsets


def _cut(block: Block) -> Mapping:
    texts = block.texts()
    words = texts.words()
    span_starts, span_ends = (
        np.searchsorted(words.starts, offsets)
        for offsets in block.received("start", "end")
    )
    doc_indices, span_starts, span_ends = merge_spans(
        find_segment_indices(span_starts, words.bounds), span_starts, span_ends
    )
    next_word_starts = np.append(words.starts, len(texts.data))[span_ends]
    kept_texts = texts.without(
        words.starts[span_starts],
        np.minimum(next_word_starts, texts.bounds[doc_indices + 1]),
    )
    is_not_null = block.rows[block.content].is_valid()
    return {
        "kept_text": pc.if_else(is_not_null, kept_texts.to_arrow(), pa.scalar(None)),
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(doc_indices, span_ends - span_starts, len(block.rows)),
    }
