"""A language model vocabulary that encodes every word as a unique token sequence.

The most frequent words are one token each. Every other word is terminated with a space and split
into subword *pieces* by greedy left-to-right longest match. The pieces are the most frequent byte
strings in those words plus all single bytes, so no word is out of vocabulary.

Word counts grow with the corpus, so they stay in a DataFrame and are never collected or broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from gradeloom.llm.arrays import concat_ranges
from gradeloom.llm.texts import Texts, slice_by_bytes

_MAX_PIECE_BYTES = 4
# A piece's key packs its bytes as a little-endian integer, with its length in the higher bits.
_LENGTH_SHIFT = 8 * _MAX_PIECE_BYTES
_SINGLE_BYTE_KEYS = np.arange(256) | 1 << _LENGTH_SHIFT
# Words never contain a space, so that byte serves as the end-of-word marker.
_END_OF_WORD = 0x20
# Tasks pre-aggregate this many bytes of text at a time, emitting one row per distinct word.
_COUNT_BATCH_SIZE = 16 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The token vocabulary, held in memory by every task.

    Attributes:
        keys: the hashes of the single-token words.
        pieces: the piece keys, starting with all single bytes in order.
        ids: the token id of each piece, then of each single-token word. More frequent tokens have
            lower ids.
        frequencies: the corpus frequency of each id.
    """

    keys: np.ndarray
    pieces: np.ndarray
    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, n_words: int, n_pieces: int) -> "Vocabulary":
        """Select the top words and multi-byte pieces from ``count_words``, breaking ties by key."""
        keys = _get_most_frequent_keys(counts, n_words)
        multi_byte_keys = _get_most_frequent_keys(
            _totals(counts, partial(_count_pieces, whole=keys)), n_pieces
        )
        pieces = np.append(_SINGLE_BYTE_KEYS, multi_byte_keys)
        frequencies = np.zeros(len(pieces) + len(keys))
        unranked_vocab = cls(keys, pieces, np.arange(len(frequencies)), frequencies)
        token_counts = _totals(
            counts, partial(_count_tokens, vocabulary=unranked_vocab)
        ).toArrow()
        frequencies[token_counts["key"].to_numpy()] = token_counts["n"].to_numpy()
        order = np.argsort(-frequencies, kind="stable")
        return cls(keys, pieces, np.argsort(order), frequencies[order])

    def spell(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning their concatenated token ids and per-word bounds."""
        terminated_words = _append_end_of_word(words)
        tokens = _match_longest_pieces(terminated_words.data, self.pieces)
        piece_lengths = (self.pieces >> _LENGTH_SHIFT).astype(np.int8).take(tokens)

        starts = terminated_words.bounds[:-1]
        ranks = _lookup_indices(_hash_words(words), self.keys)
        is_whole_word = ranks >= 0
        tokens[starts[is_whole_word]] = len(self.pieces) + ranks[is_whole_word]
        is_token_start = np.zeros(len(tokens) + 1, bool)
        is_token_start[terminated_words.bounds] = True
        positions = starts[~is_whole_word]
        while len(positions):
            positions = positions + piece_lengths[positions]
            positions = positions[~is_token_start[positions]]
            is_token_start[positions] = True
        token_starts = np.flatnonzero(is_token_start[:-1])
        return self.ids.take(tokens.take(token_starts)), np.searchsorted(
            token_starts, terminated_words.bounds
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in ``text``, with its hash ``key`` and exact count ``n``."""

    def extract_words(column: pa.Array) -> Iterator[pa.Array]:
        for chunk in slice_by_bytes(column):
            chunk_texts = Texts.of(column[chunk])
            spans = chunk_texts.words()
            yield chunk_texts.slices(spans.starts, spans.ends).cast(pa.binary())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _COUNT_BATCH_SIZE):
                all_words = pa.chunked_array(list(extract_words(batch["text"][chunk])))
                words, n = pc.value_counts(all_words).flatten()
                yield pa.record_batch(
                    {"key": _hash_words(Texts.of(words)), "word": words, "n": n}
                )

    partial_counts_df = texts.mapInArrow(
        count_partition, "key long, word binary, n long"
    )
    return partial_counts_df.groupBy("key", "word").agg(F.sum("n").alias("n"))


def _get_most_frequent_keys(counts: DataFrame, limit: int) -> np.ndarray:
    top_df = counts.select("key", "n").orderBy(desc("n"), "key").limit(limit)
    return top_df.toArrow()["key"].to_numpy()


def _totals(
    counts: DataFrame, count_fn: Callable[[Texts, np.ndarray], Iterator[tuple]]
) -> DataFrame:
    """Apply ``count_fn`` to the word counts and sum the resulting ``n`` by ``key``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["word"]):
                for keys, n in count_fn(
                    Texts.of(batch["word"][chunk]), batch["n"][chunk].to_numpy()
                ):
                    grouped = pa.table({"key": keys, "n": n}).group_by(
                        "key", use_threads=False
                    )
                    yield from grouped.aggregate([("n", "sum")]).to_batches()

    partial_sums_df = counts.select("word", "n").mapInArrow(
        aggregate_partition, "key long, n_sum long"
    )
    return partial_sums_df.groupBy("key").agg(F.sum("n_sum").alias("n"))


def _count_pieces(words: Texts, n: np.ndarray, whole: np.ndarray) -> Iterator[tuple]:
    terminated_words = _append_end_of_word(words)
    lengths = np.diff(terminated_words.bounds)
    needs_split = _lookup_indices(_hash_words(words), whole) < 0
    remaining_bytes = np.repeat(lengths * needs_split, lengths) - concat_ranges(
        0, lengths
    )
    n = np.repeat(n, lengths)
    for length, keys in _iter_piece_keys(terminated_words):
        yield keys[remaining_bytes >= length], n[remaining_bytes >= length]


def _count_tokens(
    words: Texts, n: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple]:
    tokens, bounds = vocabulary.spell(words)
    yield tokens, np.repeat(n, np.diff(bounds))


def _iter_piece_keys(terminated_words: Texts) -> Iterator[tuple[int, np.ndarray]]:
    octets = terminated_words.octets()[:-1].astype(np.int64)
    for length in range(2, _MAX_PIECE_BYTES + 1):
        yield length, octets & ((1 << 8 * length) - 1) | length << _LENGTH_SHIFT


def _match_longest_pieces(data: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Return the index of the longest piece starting at each byte, using a vectorized trie lookup.

    Nodes are numbered per depth, with one extra sentinel node for prefixes that match no piece.
    """
    length_order = np.argsort(pieces).astype(np.int32)
    keys = pieces.take(length_order)
    padded = np.pad(data, (0, _MAX_PIECE_BYTES))
    lengths = keys >> _LENGTH_SHIFT
    nodes = keys & 0xFF
    n_nodes = 256
    current_nodes = data.astype(np.int32)
    longest_matches = data.astype(np.int32)
    for depth in range(1, _MAX_PIECE_BYTES):
        is_active = lengths > depth
        terminal_pieces = np.flatnonzero(lengths == depth + 1)
        edge_keys = nodes[is_active] << 8 | keys[is_active] >> 8 * depth & 0xFF
        edges, nodes[is_active] = np.unique(edge_keys, return_inverse=True)
        children = np.full(n_nodes << 8, len(edges), np.int32)
        children[edges], n_nodes = np.arange(len(edges)), len(edges) + 1
        piece_by_node = np.zeros(n_nodes, np.int32)
        piece_by_node[nodes[terminal_pieces]] = terminal_pieces
        current_nodes = children.take(
            current_nodes << 8 | padded[depth : depth + len(data)]
        )
        np.maximum(
            longest_matches, piece_by_node.take(current_nodes), out=longest_matches
        )
    return length_order.take(longest_matches)


def _append_end_of_word(words: Texts) -> Texts:
    data = np.insert(words.data, words.bounds[1:], _END_OF_WORD)
    return Texts(data, words.bounds + np.arange(len(words.bounds)))


def _hash_words(words: Texts) -> np.ndarray:
    return words.hashes(words.bounds[:-1], words.bounds[1:]).view(np.int64)


def _lookup_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    return pc.index_in(keys, pa.array(known_keys)).fill_null(-1).to_numpy()
