"""Cache token ids so that each distinct word is tokenised only once per task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from gradeloom.llm.arrays import GOLDEN_RATIO_64, lengths_to_bounds, concat_ranges
from gradeloom.llm.texts import Texts, pack_prefix_bytes

# Bytes of text per batch; tokenising needs about 50 times as much memory.
TOKENISE_BATCH_BYTES = 1 << 20

_SLOT_BITS = 21
_MAX_CACHED_IDS = 1 << 23


class TokenCache:
    """A bounded cache of token ids, keyed by 64-bit word hash.

    Args:
        encode: takes a binary array of words and returns their concatenated token ids and the
            number of tokens in each word.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._forget()

    def tokenise(
        self, texts: Texts, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text.

        ``split_mask`` marks the bytes before which a text can be split without changing its ids.
        """
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        split_mask = np.append(split_mask, True)
        split_mask[texts.bounds] = True
        word_bounds = np.flatnonzero(split_mask)
        starts, counts = self._look_up(texts, word_bounds[:-1], word_bounds[1:])
        bounds = lengths_to_bounds(counts)[np.searchsorted(word_bounds, texts.bounds)]
        return self._ids.take(concat_ranges(starts, counts)), bounds

    def _look_up(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the start offset and count of each word's token ids.

        Cache misses are encoded and evict the existing entry in their slot.
        """
        hashes = texts.hashes(starts, ends)
        # The slot also depends on the word's leading bytes, which guards against hash collisions.
        slots = (
            hashes ^ pack_prefix_bytes(texts.octets(), starts, ends) * GOLDEN_RATIO_64
        ) >> (64 - _SLOT_BITS)
        slots = slots.view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != hashes)
        if len(misses):
            new_hashes, inverse = np.unique(hashes[misses], return_inverse=True)
            word_indices = np.empty(len(new_hashes), np.int64)
            word_indices[inverse] = misses
            sort_order = np.argsort(word_indices)
            sorted_indices = word_indices[sort_order]
            ids, counts = self._encode(
                texts.slices(starts[sorted_indices], ends[sorted_indices])
            )
            spans = np.empty((len(new_hashes), 2), np.int32)
            spans[sort_order] = np.column_stack(
                [len(self._ids) + lengths_to_bounds(counts)[:-1], counts]
            )
            entries[misses, 1] = spans.view(np.uint64)[inverse, 0]
            self._table[slots[word_indices]] = np.column_stack(
                [new_hashes, spans.view(np.uint64)]
            )
            self._ids = np.concatenate([self._ids, ids])
        return entries.view(np.int32)[:, 2:].T.astype(np.int64, order="C")

    def _forget(self) -> None:
        self._table = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        self._ids = np.empty(0, np.int32)
