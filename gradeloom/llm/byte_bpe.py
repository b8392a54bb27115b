"""Vectorised byte-level BPE encoding of words, producing the same token ids as the tokenizer.

The pre-tokenizer pattern never splits a word of Latin letters, so only the BPE merges remain, and
NumPy applies them to all such words in one batch. Other words fall back to the tokenizer.
"""

import string
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gradeloom.llm.arrays import lengths_to_bounds, concat_ranges
from gradeloom.llm.texts import Texts

_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_MAX_PLAIN_WORD_LENGTH = 64
_WORDS_PER_CALL = 500
_NO_MERGE = (1 << 31) - 1

# A batch of encoded words: word indices, token count per word, and concatenated token ids.
_Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def is_standard_byte_bpe(config: dict) -> bool:
    """Return whether a tokenizer config is plain byte-level BPE with the standard pattern."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(_byte_symbols())
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or not all(" " < char <= "~" for char in token["content"])
            or token["content"].isalpha()
            for token in config["added_tokens"]
        )
    )


class WordEncoder:
    """Splits texts into words and encodes them as token ids. Create one instance per task."""

    def __init__(self, tokenizer: Tokenizer, config: dict):
        self._tokenizer = tokenizer
        vocab = config["model"]["vocab"]
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merge_table = np.array(
            [(vocab[a] << 32 | vocab[b], vocab[a + b]) for a, b in merges]
        ).reshape(-1, 2)
        self._pairs = pd.Index(merge_table[:, 0])
        self._merged = merge_table[:, 1]
        self._byte_ids = np.array(
            [vocab[symbol] for symbol in _byte_symbols()], np.int32
        )
        added_token_chars = {
            char for token in config["added_tokens"] for char in token["content"]
        }
        self._is_stop = np.zeros(256, bool)
        self._is_stop[
            [ord(char) for char in set(string.punctuation) - added_token_chars]
        ] = True

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which the tokenizer splits regardless of wider context.

        These are a space or line feed after a visible character, a space before one, a letter after
        such a line feed, and punctuation after a letter. Only Latin-1 characters are considered.
        """
        is_letter = (data | 0x20) - ord("a") < 26
        # 0xC3 is the UTF-8 lead byte of À to ÿ, which are all letters except × and ÷.
        is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
        is_letter[:-1] |= is_accented
        is_letter[1:] |= is_accented
        is_visible = is_letter | (data - 0x21 < 0x5E)
        is_space = data == 0x20
        is_line_feed = data == 0x0A
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = is_visible[:-1] & (is_space | is_line_feed)[1:]
        is_boundary[2:] |= is_visible[:-2] & is_line_feed[1:-1] & is_letter[2:]
        is_boundary[:-1] |= is_space[:-1] & is_visible[1:]
        after_letter = 1 + np.flatnonzero(is_letter[:-1] & (is_visible ^ is_letter)[1:])
        is_boundary[after_letter] = self._is_stop[data[after_letter]]
        return is_boundary

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        words = words.cast(pa.large_string())
        is_plain = np.array(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        is_plain &= pc.binary_length(words).to_numpy() <= _MAX_PLAIN_WORD_LENGTH
        encoded_batches = [
            *self._merge(Texts.of(words), np.flatnonzero(is_plain)),
            *self._ask(words, np.flatnonzero(~is_plain)),
        ]
        word_indices, counts, ids = map(np.concatenate, zip(*encoded_batches))
        order = np.argsort(word_indices)
        return (
            ids.take(concat_ranges(lengths_to_bounds(counts)[order], counts[order])),
            counts[order],
        )

    def _merge(self, words: Texts, selected: np.ndarray) -> Iterator[_Encoded]:
        """Apply each word's lowest-ranked merge, the leftmost on ties, until none remains.

        Words with the same token count form a matrix. Each merge removes one column, so the next
        iteration batches them with the words that started one byte shorter.
        """
        lengths = np.diff(words.bounds)[selected]
        max_length = lengths.max(initial=0)
        word_indices, (ids, ranks) = selected[:0], np.empty(
            (2, 0, max_length), np.int32
        )
        for width in range(max_length, 0, -1):
            new_indices = selected[lengths == width]
            columns = np.arange(width)
            byte_ids = self._byte_ids[
                words.data[words.bounds[new_indices, None] + columns]
            ]
            word_indices, ids = np.append(word_indices, new_indices), np.vstack(
                [ids, byte_ids]
            )
            ranks = np.vstack(
                [ranks, self._ranks(byte_ids, np.roll(byte_ids, -1, axis=1))]
            )
            ranks[:, -1] = _NO_MERGE
            merge_pos = np.arange(len(ids)) * width + ranks.argmin(axis=1)
            done = ranks.take(merge_pos) == _NO_MERGE
            yield word_indices[done], np.full(done.sum(), width), ids[done].ravel()

            word_indices, merge_pos, keep_mask = (
                word_indices[~done],
                merge_pos[~done],
                np.repeat(~done, width),
            )
            ids.put(merge_pos, self._merged.take(ranks.take(merge_pos)))
            ranks.put(
                merge_pos - 1, self._ranks(ids.take(merge_pos - 1), ids.take(merge_pos))
            )
            ranks.put(
                merge_pos,
                self._ranks(ids.take(merge_pos), ids.take(merge_pos + 2, mode="clip")),
            )
            keep_mask[merge_pos + 1] = False
            ids, ranks = (
                m.compress(keep_mask).reshape(len(merge_pos), width - 1)
                for m in (ids, ranks)
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``_NO_MERGE`` if it has none."""
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (ranks & _NO_MERGE).astype(np.int32).reshape(left.shape)

    def _ask(self, words: pa.Array, selected: np.ndarray) -> Iterator[_Encoded]:
        for start in range(0, len(selected), _WORDS_PER_CALL):
            word_indices = selected[start : start + _WORDS_PER_CALL]
            batch = words.take(word_indices).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            yield word_indices, counts, np.array(encoding.ids, np.int32)


def _byte_symbols() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, count(0x100))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]
