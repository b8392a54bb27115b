"""Store a batch of texts in one UTF-8 buffer, so tasks can vectorize over rows and words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gradeloom.llm.arrays import (
    CACHE_CHUNK_ITEMS,
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    split_by_size,
    mix64,
)

# Regex character class of the word delimiters.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
# Bytes of text that a task processes per batch. Longer texts are not split.
BATCH_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 64
_MAX_VECTORIZED_HASH_BYTES = 256
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """The byte span of each word in a batch. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating null as empty."""
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data + (self.data - ord("A") < 26) * np.uint8(32), self.bounds
        )

    def words(self) -> WordSpans:
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = (self.data != 0x20) & (self.data - 0x09 > 4)
        continues_word = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte[1:] ^ continues_word)
        ends = np.flatnonzero(is_word_byte[:-1] ^ continues_word)
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each span."""
        offsets = np.column_stack([starts, ends]).ravel()
        if (offsets[1:] >= offsets[:-1]).all():
            spans_and_gaps = Texts(
                self.data, np.append(offsets, len(self.data))
            ).to_arrow()
            return spans_and_gaps.take(np.arange(0, len(offsets), 2))
        raw_bytes = self.data.tobytes()
        spans = zip(starts.tolist(), ends.tolist())
        return pa.array(
            [raw_bytes[start:end] for start, end in spans], pa.large_binary()
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with spans removed. Spans must be sorted, disjoint and in one text each."""
        offsets = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(offsets) - 1) % 2 == 0, np.diff(offsets))
        cumulative_removed = lengths_to_bounds(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(self.data[keep_mask], self.bounds - cumulative_removed)

    def octets(self) -> np.ndarray:
        """Return the eight bytes at each position as a zero-padded little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes. Different seeds give independent hashes."""
        octets, lengths = self.octets(), ends - starts
        hashes = (lengths + (seed << 40)).view(np.uint64) * GOLDEN_RATIO_64
        for chunk_start in range(0, len(starts), CACHE_CHUNK_ITEMS):
            chunk = slice(chunk_start, chunk_start + CACHE_CHUNK_ITEMS)
            hashes[chunk] = mix64(
                hashes[chunk] ^ pack_prefix_bytes(octets, starts[chunk], ends[chunk])
            )
            pending = chunk_start + np.flatnonzero(lengths[chunk] > 8)
            offset = 8
            while len(pending) and offset < _MAX_VECTORIZED_HASH_BYTES:
                next_bytes = pack_prefix_bytes(
                    octets, starts.take(pending) + offset, ends.take(pending)
                )
                hashes[pending], offset = (
                    mix64(hashes.take(pending) ^ next_bytes),
                    offset + 8,
                )
                pending = pending.compress(lengths.take(pending) > offset)
        for index in np.flatnonzero(lengths > _MAX_VECTORIZED_HASH_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : ends[index]], seed
            )
        return hashes


def pack_prefix_bytes(
    octets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack up to eight leading bytes of each span into an integer, given ``Texts.octets()``."""
    return octets[starts] & _PREFIX_MASKS.take(ends - starts, mode="clip")


def slice_by_bytes(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a string or binary column into slices of about ``limit`` bytes each."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return split_by_size(lengths + _ROW_OVERHEAD_BYTES, limit)
