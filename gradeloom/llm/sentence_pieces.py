"""SentencePiece encoding and decoding of a text column.

The ``sentencepiece`` library is only used for normalisation. Segmentation uses suffix-array
matching (``piece_lattice``) and runs only on the words in each batch that the task has not already
cached. No shuffle is required.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from gradeloom.llm.arrays import lengths_to_bounds, split_by_size
from gradeloom.llm.lexicon import TOKENISE_BATCH_BYTES, TokenCache
from gradeloom.llm.piece_lattice import Segmenter
from gradeloom.llm.piece_model import (
    BYTE,
    CONTROL,
    LITERAL_PIECE_TYPES,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
)
from gradeloom.llm.tables import column_named
from gradeloom.llm.texts import Texts, slice_by_bytes

_ID_BATCH_SIZE = 1 << 20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids"
) -> DataFrame:
    """Add or replace ``ids_col`` with the piece ids of each text, without BOS or EOS tokens.

    Empty text yields an empty list and null text yields null. Rows are encoded independently, so
    duplicate rows get the same ids. Out-of-vocabulary characters use byte fallback if the model
    supports it; otherwise each run of them becomes one unknown id. Empty input gives empty output.

    Texts are never truncated, and encoding one takes about 60 times its size in memory. A word with
    no split points needs lattice relaxation one character at a time, at about 30 seconds per MB.
    """
    model = PieceModel.load(model_path)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        for batch in batches:
            for chunk in slice_by_bytes(batch, TOKENISE_BATCH_BYTES):
                yield encoder(batch[chunk])

    return docs.withColumn(ids_col, encode(column_named(text_col).cast("string")))


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with the text decoded from each list of piece ids.

    A null list yields null. Control pieces decode to an empty string, null or out-of-range ids to
    the unknown piece, and each byte piece that is not part of valid UTF-8 to U+FFFD. Decoding
    recovers the normalised text, except that a literal U+2581 becomes a space.
    """
    model = PieceModel.load(model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for batch in batches:
            for chunk in split_by_size(_list_lengths(batch), _ID_BATCH_SIZE):
                yield decoder(batch[chunk])

    return df.withColumn(text_col, decode(column_named(ids_col)))


def encode_and_verify(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``piece_ids`` and ``round_trip``, which is true if they decode to the input.

    Encoding and decoding run in the same worker. Null text yields null ids, which decode to null.
    """
    model = PieceModel.load(model_path)

    @arrow_udf("piece_ids array<int>, round_trip boolean")
    def check_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for batch in batches:
            for chunk in slice_by_bytes(batch, TOKENISE_BATCH_BYTES):
                ids = encoder(batch[chunk])
                matches = pc.equal(decoder(ids), batch[chunk]).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, matches], ["piece_ids", "round_trip"]
                )

    encoded = docs.withColumn(
        "piece_ids", check_round_trip(column_named(text_col).cast("string"))
    )
    return encoded.withColumns(
        {name: encoded.piece_ids[name] for name in ("piece_ids", "round_trip")}
    )


class _Encoder:
    def __init__(self, model: PieceModel):
        self._normalise = SentencePieceProcessor(model_proto=model.serialised).normalize
        self._lexicon = TokenCache(Segmenter(model))
        self._partable = _splittable_byte_pairs(model)
        self._unknown_id = model.ids_of(UNKNOWN)[0]

    def __call__(self, column: pa.Array) -> pa.Array:
        normalised = [
            self._normalise(text) for text in Texts.of(column).to_arrow().to_pylist()
        ]
        texts = Texts.of(pa.array(normalised, pa.large_binary()))
        ids, bounds = self._lexicon.tokenise(
            texts, self._partable[_byte_pairs(texts.data)]
        )
        unknown_idx = np.flatnonzero(ids == self._unknown_id)
        repeated_unknown_idx = np.setdiff1d(
            unknown_idx[1:][np.diff(unknown_idx) == 1], bounds
        )
        bounds = bounds - np.searchsorted(repeated_unknown_idx, bounds)
        return pa.ListArray.from_arrays(
            bounds, np.delete(ids, repeated_unknown_idx), mask=column.is_null()
        )


def _splittable_byte_pairs(model: PieceModel) -> np.ndarray:
    """Build a lookup table of byte pairs that span a character boundary and occur in no piece."""
    pieces = Texts.of(
        pa.array(
            [model.pieces[piece_id] for piece_id in model.ids_of(*LITERAL_PIECE_TYPES)]
        )
    )
    splittable = np.arange(1 << 16) & 0xC0 != 0x80
    splittable[np.delete(_byte_pairs(pieces.data), pieces.bounds[:-1])] = False
    return splittable


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each byte and the byte before it into a uint16."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return pairs


class _Decoder:
    def __init__(self, model: PieceModel):
        decoders = {
            **dict.fromkeys(
                LITERAL_PIECE_TYPES,
                lambda piece_id: model.pieces[piece_id]
                .replace(SPACE_SYMBOL, " ")
                .encode(),
            ),
            BYTE: lambda piece_id: bytes([model.byte_of(piece_id)]),
            UNKNOWN: lambda _: model.unknown_surface.encode(),
            CONTROL: lambda _: b"",
        }
        self._spellings = [
            decoders[piece_type](piece_id)
            for piece_id, piece_type in enumerate(model.types)
        ]
        self._table = pa.array(self._spellings, pa.large_binary())
        self._unknown_id = model.ids_of(UNKNOWN)[0]
        self._is_control = np.array(model.types) == CONTROL
        self._model = model

    def __call__(self, column: pa.Array) -> pa.Array:
        ids, bounds = column.flatten().fill_null(-1).to_numpy(), lengths_to_bounds(
            _list_lengths(column)
        )
        ids = np.where((ids >= 0) & (ids < len(self._table)), ids, self._unknown_id)
        piece_bytes = Texts.of(self._table.take(ids))
        # Byte pieces separated by a control piece must not combine into one character.
        split_points = np.union1d(bounds, np.flatnonzero(self._is_control.take(ids)))
        runs = (
            Texts(piece_bytes.data, piece_bytes.bounds[split_points])
            .to_arrow()
            .to_pylist()
        )
        texts = [
            "".join(map(_decode_with_replacement, runs[run_start:run_end]))[
                self._added_spaces(ids[start:end]) :
            ]
            for (start, run_start), (end, run_end) in pairwise(
                zip(bounds, split_points.searchsorted(bounds))
            )
        ]
        return pc.if_else(
            column.is_valid(), pa.array(texts, pa.string()), pa.scalar(None)
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces introduced by normalisation."""
        model, count = self._model, 0
        for piece_id in ids if model.adds_space or model.trims_spaces else ():
            has_leading_space = model.types[
                piece_id
            ] in LITERAL_PIECE_TYPES and model.pieces[piece_id].startswith(SPACE_SYMBOL)
            count += has_leading_space
            if len(self._spellings[piece_id]) > has_leading_space or (
                has_leading_space and not model.trims_spaces
            ):
                break
        return count


def _decode_with_replacement(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape"))


def _list_lengths(column: pa.Array) -> np.ndarray:
    return pc.list_value_length(column).fill_null(0).to_numpy()
