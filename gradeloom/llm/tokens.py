"""Tokenize texts with a ``tokenizers`` file and pack the token ids into bytes."""

import json
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gradeloom.llm import byte_bpe
from gradeloom.llm.arrays import lengths_to_bounds
from gradeloom.llm.lexicon import TOKENISE_BATCH_BYTES, TokenCache
from gradeloom.llm.texts import Texts, slice_by_bytes


def make_token_packer(tokenizer_path: str, end_id: int) -> tuple[Callable, np.dtype]:
    """Create a packer factory that encodes texts without special tokens and appends ``end_id``.

    Returns:
        A factory to call once per task, and the smallest unsigned dtype that fits the ids. The
        factory returns a function that maps texts to their ids as bytes, treating null as empty.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    return (
        lambda: partial(
            _pack_token_ids, _make_encoder(tokenizer_json), end_id, id_type
        ),
        id_type,
    )


def _pack_token_ids(
    encode: Callable, end_id: int, id_type: np.dtype, texts: pa.Array
) -> pa.Array:
    packed_chunks = []
    for chunk in slice_by_bytes(texts, TOKENISE_BATCH_BYTES):
        ids, bounds = encode(Texts.of(texts[chunk]))
        terminated_ids = np.insert(ids.astype(id_type), bounds[1:], end_id)
        bounds = (bounds + np.arange(len(bounds))) * id_type.itemsize
        packed_chunks.append(Texts(terminated_ids.view(np.uint8), bounds).to_arrow())
    return pa.concat_arrays(packed_chunks).cast(pa.binary())


def _make_encoder(tokenizer_json: str):
    """Return a function mapping texts to ids and bounds, encoding per word when that is exact."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer_json)
    if not byte_bpe.is_standard_byte_bpe(config):
        return partial(_encode_texts, tokenizer)
    word_encoder = byte_bpe.WordEncoder(tokenizer, config)
    token_cache = TokenCache(word_encoder)
    return lambda texts: token_cache.tokenise(texts, word_encoder.safe_cuts(texts.data))


def _encode_texts(tokenizer: Tokenizer, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        for text in texts.to_arrow().cast(pa.large_string()).to_pylist()
    ]
    return np.concatenate(ids), lengths_to_bounds([len(text_ids) for text_ids in ids])
