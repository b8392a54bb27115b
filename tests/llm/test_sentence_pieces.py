import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from gradeloom.llm import piece_lattice
from gradeloom.llm.piece_model import PieceModel
from gradeloom.llm.queries import PIECE_MODEL, get_tokenizer_path
from gradeloom.llm.sentence_pieces import (
    decode_pieces,
    encode_and_verify,
    encode_pieces,
)
from tests.llm.corpora import collect_in_input_order, mixed_corpus, table

# Appending this trainer setting to a model file turns it into a unigram model with the same pieces.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


def defined_piece(text):
    """Return the protobuf bytes to append to a model file to add a user-defined piece."""
    entry = b"\x0a%c%s\x18\x04" % (len(text.encode()), text.encode())
    return b"\x0a%c%s" % (len(entry), entry)


def generate_edge_case_texts(extra_parts=()):
    rng = random.Random(0)
    parts = [
        *"    \n\taabeeinst.=-0é語𠜎\x00",
        " " * 17,
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "====",
    ]
    parts += extra_parts
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)]


def test_bpe_ids_match_sentencepiece_and_round_trip(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=path)
    rows = mixed_corpus() + list(
        enumerate([*generate_edge_case_texts(), "ab" * 150_000, "a▁b"])
    )
    decoded_df = decode_pieces(
        encode_pieces(table(spark, rows), path), path, text_col="decoded"
    )
    for row in collect_in_input_order(decoded_df, len(rows)):
        if row["text"] is None:
            assert row["piece_ids"] is None and row["decoded"] is None
        else:
            assert row["piece_ids"] == reference.encode(row["text"])
            assert row["decoded"] == row["text"].replace("▁", " ")


@pytest.mark.parametrize("kind", [b"", UNIGRAM_MODEL_OVERRIDE], ids=["bpe", "unigram"])
def test_windowed_indexing_of_long_words_preserves_ids(tmp_path, monkeypatch, kind):
    # This synthetic user-defined piece overlaps itself, so each match depends on all earlier ones.
    model_bytes = (
        Path(get_tokenizer_path(PIECE_MODEL)).read_bytes() + defined_piece("=0=") + kind
    )
    (tmp_path / "marked.model").write_bytes(model_bytes)
    segmenter = piece_lattice.Segmenter(PieceModel.load(str(tmp_path / "marked.model")))
    texts = generate_edge_case_texts(["=0" * 9])[:60]
    words = pa.array(
        [text.replace(" ", "▁").encode() for text in [*texts, "".join(texts)]]
    )
    expected = segmenter(words)
    indexed_windows = []
    original_suffix_array = piece_lattice.suffix_array
    monkeypatch.setattr(piece_lattice, "_WINDOW_CHARACTERS", 37)
    monkeypatch.setattr(
        piece_lattice,
        "suffix_array",
        lambda *args: indexed_windows.append(args[0]) or original_suffix_array(*args),
    )
    assert [list(values) for values in segmenter(words)] == [
        list(values) for values in expected
    ]
    assert max(map(len, indexed_windows)) < 70


def test_unigram_path_scores_match_sentencepiece(spark, tmp_path):
    path = tmp_path / "unigram.model"
    model_bytes = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    # Runs of spaces score -1e9, which would cause precision loss in SentencePiece's float32 sums.
    path.write_bytes(
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
        + UNIGRAM_MODEL_OVERRIDE
    )
    reference = SentencePieceProcessor(model_file=str(path))
    for row in encode_pieces(
        table(spark, enumerate(generate_edge_case_texts())), str(path)
    ).collect():
        best_score = sum(map(reference.get_score, reference.encode(row.text)))
        assert sum(map(reference.get_score, row.piece_ids)) == best_score
        assert reference.decode(row.piece_ids) == row.text


@pytest.mark.parametrize("kind", [b"", UNIGRAM_MODEL_OVERRIDE], ids=["bpe", "unigram"])
def test_user_defined_piece_encoding_matches_sentencepiece(spark, tmp_path, kind):
    # Synthetic user-defined pieces, some of which overlap each other, themselves or learned pieces.
    user_pieces = ["<turn>", "<turn>>", "n>>t", "ingthe", "=0=", "▁<sep>", "𠜎"]
    model_bytes = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    model_bytes = model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
    path = str(tmp_path / "marked.model")
    Path(path).write_bytes(
        model_bytes + b"".join(map(defined_piece, user_pieces)) + kind
    )
    reference = SentencePieceProcessor(model_file=path)
    docs = table(
        spark,
        enumerate(generate_edge_case_texts(["<turn>", ">", ">t", "<sep>", "=0=0="])),
    )
    seen_ids = set()
    for row in decode_pieces(
        encode_pieces(docs, path), path, text_col="decoded"
    ).collect():
        expected = reference.encode(row.text)
        # Unigram paths can tie, so only their scores have to match.
        assert row.piece_ids == expected or kind == UNIGRAM_MODEL_OVERRIDE
        assert sum(map(reference.get_score, row.piece_ids)) == sum(
            map(reference.get_score, expected)
        )
        assert row.decoded == row.text
        seen_ids.update(row.piece_ids)
    assert seen_ids >= set(map(reference.piece_to_id, user_pieces))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    rng = random.Random(1)
    reference = SentencePieceProcessor(model_file=path)
    candidate_ids = [0, 1, 2, 35, 198, 172, 230, 133, 259, 264, 28705, 28708]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(1000)
    ]
    rows = enumerate([*id_sequences, [None, -5, 10**6]])
    ids_df = spark.createDataFrame(rows, "n int, piece_ids array<int>")
    texts = [row.text for row in sorted(decode_pieces(ids_df, path).collect())]
    assert texts == [reference.decode(ids) for ids in [*id_sequences, [0, 0, 0]]]


def test_flags_round_trip_failures(spark):
    docs = table(spark, enumerate(["a b", "a▁b", "", None]))
    rows = collect_in_input_order(
        encode_and_verify(docs, get_tokenizer_path(PIECE_MODEL)), 4
    )
    assert [row["round_trip"] for row in rows] == [True, False, True, True]
    assert [row["piece_ids"] for row in rows[1:]] == [rows[0]["piece_ids"], [], None]


def test_empty_input_returns_no_rows(no_documents):
    path = get_tokenizer_path(PIECE_MODEL)
    assert decode_pieces(encode_pieces(no_documents, path), path).collect() == []
