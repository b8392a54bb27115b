"""Segment a batch of words into SentencePiece pieces using a suffix array of the batch.

The words are concatenated and their suffixes sorted. A binary search per piece gives the range of
its occurrences; each occurrence is an edge of the lattice. The edges are sorted by position and
relaxed from left to right, vectorised across words, keeping one incoming edge per position:

* for a unigram model, the edge on the best-scoring path (Viterbi);
* for a BPE model, the edge whose piece would not be merged with the preceding piece. There is
  exactly one, because a sequence is a valid BPE encoding if and only if each adjacent pair is
  (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).

User-defined pieces, such as chat markers, outscore all others in a unigram model. In a BPE model
they are matched first, leftmost-longest, and are never merged.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gradeloom.llm.arrays import (
    lengths_to_bounds,
    split_by_size,
    concat_ranges,
    run_bounds,
)
from gradeloom.llm.piece_model import (
    BPE,
    BYTE,
    LITERAL_PIECE_TYPES,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from gradeloom.llm.texts import Texts

# Sentinel id for an out-of-vocabulary character, and for the predecessor of a word's first piece.
_NO_PIECE = -1
_UNKNOWN_PENALTY = 10.0
# Unigram score of a user-defined piece, per byte after the first.
_USER_DEFINED_BONUS = 0.1
_BATCH_CHARACTERS = 200_000
_WINDOW_CHARACTERS = 280_000
_MAX_CODE = 0xFFFFFFFF
# Size (a prime) of the hash table that caches BPE validity checks for pairs of pieces.
_PAIR_SLOTS = 1_048_573

_Edges = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


class Segmenter:
    """Encodes normalised words with a SentencePiece model. Create one instance per task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._ids = np.array(
            sorted(model.ids_of(*LITERAL_PIECE_TYPES), key=model.pieces.__getitem__),
            np.int32,
        )
        self._scores = {
            model.pieces[piece_id]: model.scores[piece_id]
            for piece_id in self._ids.tolist()
        }
        self._lengths = np.array([len(piece) for piece in self._scores], np.int32)
        self._length_of = np.ones(len(model.pieces) + 1, np.int64)
        self._length_of[self._ids] = self._lengths
        self._depth = int(self._lengths.max())
        # Pad each piece with the minimum and maximum code to get its binary search bounds.
        char_mask = np.arange(self._depth) < self._lengths[:, None]
        padded = np.zeros(char_mask.shape, np.uint32)
        padded[char_mask] = _to_code_points("".join(self._scores))
        self._lowest = _to_sort_keys(padded)
        self._highest = _to_sort_keys(np.where(char_mask, padded, _MAX_CODE))
        self._byte_ids = np.array(
            sorted(model.ids_of(BYTE), key=model.byte_of), np.int32
        )
        self._unknown_id = model.ids_of(UNKNOWN)[0]
        self._is_defined = np.append(np.equal(model.types, USER_DEFINED), False)
        self._edge_scores = _unigram_scores(model)
        self._verdicts = np.full(_PAIR_SLOTS, -1)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the flattened piece ids and the id count per word."""
        lengths = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        chunks = split_by_size(lengths, _BATCH_CHARACTERS)
        ids, counts = zip(
            *(self._segment(words[chunk], lengths[chunk]) for chunk in chunks)
        )
        return np.concatenate(ids), np.concatenate(counts)

    def _segment(
        self, words: pa.Array, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        codes = np.insert(
            _to_code_points(Texts.of(words).data.tobytes().decode()),
            np.cumsum(lengths),
            0,
        )
        bounds = lengths_to_bounds(lengths + 1)
        relax = (
            self._relax_by_merges if self._model.kind == BPE else self._relax_by_score
        )
        last_piece = relax(
            len(codes), self._edges(codes, places=concat_ranges(0, lengths + 1))
        )

        on_path = np.zeros(len(codes), bool)
        ends = bounds[1:] - 1
        while len(ends):
            on_path[ends] = True
            ends = ends - self._length_of[last_piece[ends]]
            ends = ends[codes[ends - 1] != 0]
        ends = np.flatnonzero(on_path)
        ids, id_counts = self._spell_unknown(last_piece[ends], codes[ends - 1])
        return ids, np.diff(lengths_to_bounds(id_counts)[np.searchsorted(ends, bounds)])

    def _edges(self, codes: np.ndarray, places: np.ndarray) -> _Edges:
        """Yield the starts, ends and piece ids of matches, grouped by end offset within the word.

        The text is indexed one window at a time to bound memory use on very long words.
        """
        windows = range(0, len(codes), _WINDOW_CHARACTERS)
        has_user_defined = self._model.kind == BPE and self._is_defined.any()
        if has_user_defined:
            window_matches = (
                self._matches_ending_in(codes, window) for window in windows
            )
            user_spans = np.hstack(
                [
                    matches[:2, self._is_defined[matches[2]]]
                    for matches in window_matches
                ]
            )
            covered_before, selected_ends = _leftmost_longest(*user_spans, len(codes))
        places = places.astype(np.min_scalar_type(places.max()))
        for window in windows:
            starts, ends, pieces = matches = self._matches_ending_in(codes, window)
            if has_user_defined:
                no_overlap = covered_before[starts] == covered_before[ends]
                starts, ends, pieces = matches.compress(
                    no_overlap | (selected_ends[starts] == ends), 1
                )
            order = np.argsort(places.take(ends), kind="stable")
            for low, high in pairwise(run_bounds(places.take(ends.take(order)))):
                yield tuple(
                    values.take(order[low:high]) for values in (starts, ends, pieces)
                )

    def _matches_ending_in(self, codes: np.ndarray, window: int) -> np.ndarray:
        offset = max(0, window - self._depth)
        matches = self._matches(codes[offset : window + _WINDOW_CHARACTERS])
        matches[:2] += offset
        return matches.compress(matches[1] > window, axis=1)

    def _matches(self, codes: np.ndarray) -> np.ndarray:
        """Return the stacked starts, ends and piece ids of all matches and unknown characters."""
        suffixes = suffix_array(codes, self._depth).astype(np.int32)
        padded = np.append(codes, np.zeros(self._depth - 1, np.uint32)).astype(">u4")
        keys = _to_sort_keys(sliding_window_view(padded, self._depth)[suffixes])
        lower_bounds = np.searchsorted(keys, self._lowest, "left")
        counts = np.searchsorted(keys, self._highest, "right") - lower_bounds

        starts = suffixes[concat_ranges(lower_bounds, counts)]
        lengths = np.repeat(self._lengths, counts)
        is_unknown = codes != 0
        is_unknown[starts[lengths == 1]] = False
        unknown_starts = np.flatnonzero(is_unknown).astype(np.int32)
        pieces = np.append(
            np.repeat(self._ids, counts), np.full_like(unknown_starts, _NO_PIECE)
        )
        starts, ends = np.append(starts, unknown_starts), np.append(
            starts + lengths, unknown_starts + 1
        )
        return np.stack([starts, ends, pieces])

    def _relax_by_score(self, n_positions: int, edges: _Edges) -> np.ndarray:
        best_scores = np.zeros(n_positions)
        last_piece = np.full(n_positions, _NO_PIECE, np.int32)
        for starts, ends, pieces in edges:
            path_scores = best_scores[starts] + self._edge_scores[pieces]
            best_scores[ends] = -math.inf
            np.maximum.at(best_scores, ends, path_scores)
            is_best = path_scores == best_scores[ends]
            np.maximum.at(last_piece, ends[is_best], pieces[is_best])
        return last_piece

    def _relax_by_merges(self, n_positions: int, edges: _Edges) -> np.ndarray:
        last_piece = np.full(n_positions, _NO_PIECE, np.int32)
        for starts, ends, pieces in edges:
            valid_edges = np.flatnonzero(
                self._judge_pairs(last_piece.take(starts), pieces)
            )
            last_piece[ends.take(valid_edges)] = pieces.take(valid_edges)
        return last_piece

    def _judge_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorised, cached ``_stay_apart``. Each cache slot holds its latest pair and result."""
        base = len(self._length_of)
        pair_keys = (left.astype(np.int64) + 1) * base + right + 1
        entries = self._verdicts.take(pair_keys % _PAIR_SLOTS)
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            is_valid = [
                self._stay_apart(key // base - 1, key % base - 1)
                for key in new_keys.tolist()
            ]
            self._verdicts[new_keys % _PAIR_SLOTS] = new_entries = (
                2 * new_keys + is_valid
            )
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the text of two adjacent pieces gives the same pieces."""
        learned_ids = [
            p for p in (left, right) if p != _NO_PIECE and not self._is_defined[p]
        ]
        if right not in learned_ids:
            return True
        expected = [self._model.pieces[piece_id] for piece_id in learned_ids]
        symbols = list("".join(expected))
        get_score = self._scores.get
        scores = [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]
        while scores and (best_score := max(scores)) > -math.inf:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols == expected

    def _spell_unknown(
        self, pieces: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and the id count per edge, using byte fallback if the model has it."""
        is_unknown = pieces == _NO_PIECE
        id_counts = np.ones(len(pieces), np.int64)
        if not len(self._byte_ids):
            return np.where(is_unknown, self._unknown_id, pieces), id_counts
        code_points = codes[is_unknown] - 1
        id_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids = np.repeat(pieces, id_counts)
        ids[ids == _NO_PIECE] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, id_counts


def _unigram_scores(model: PieceModel) -> np.ndarray:
    """Return the score of each piece, followed by the score of an unknown character."""
    scores = np.array(model.scores)
    for piece_id in model.ids_of(USER_DEFINED):
        scores[piece_id] = _USER_DEFINED_BONUS * (
            len(model.pieces[piece_id].encode()) - 1
        )
    return np.append(scores, scores[model.ids_of(NORMAL)].min() - _UNKNOWN_PENALTY)


def _leftmost_longest(starts: np.ndarray, ends: np.ndarray, n_positions: int) -> tuple:
    """Select non-overlapping matches. Return prefix sums of coverage and match ends by start."""
    covered = np.zeros(n_positions, bool)
    selected_ends = np.zeros(n_positions, np.int32)
    order = np.lexsort((-ends, starts))
    for start, end in zip(starts[order].tolist(), ends[order].tolist()):
        if not covered[start]:
            covered[start:end], selected_ends[start] = True, end
    return lengths_to_bounds(covered), selected_ends


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``codes``, sorted by at least their first ``depth`` codes.

    Uses prefix doubling, except that each round packs as many ranks as fit into one int64 key.
    """
    ranks, prefix_length = codes.astype(np.int64), 1
    while True:
        bits = int(ranks.max(initial=1)).bit_length()
        keys = np.zeros(len(ranks), np.int64)
        for step in range(63 // bits):
            shifted_ranks = ranks[step * prefix_length :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length = prefix_length * (63 // bits)
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


def _to_code_points(text: str) -> np.ndarray:
    """Return the code points plus one, reserving zero as the word terminator."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4") + 1


def _to_sort_keys(codes: np.ndarray) -> np.ndarray:
    """Encode each row of codes as a byte string that preserves its sort order."""
    return codes.astype(">u4", copy=False).view(f"S{4 * codes.shape[1]}").ravel()
