"""Tests for WARC reading, writing and deduplication. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from gradeloom.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    PAGE_ID_FIELD,
    Record,
    normalise_digest,
    read_records,
    write_records,
)
from gradeloom.llm.web_archives import (
    deduplicate_archives,
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)

SCHEMA = "page_id long, url string, html string, payload int"
DUPLICATE_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
PAGES = [
    (None, "http://a.example/none", DUPLICATE_HTML),
    (7, "http://a.example/7", DUPLICATE_HTML),
    (3, "http://a.example/a b\r\nWARC-Type: x", DUPLICATE_HTML),
    (3, "http://a.example/a b\r\nWARC-Type: x", DUPLICATE_HTML),
    (4, None, None),
    (5, "", ""),
    (10, "http://a.example/10", "x" * 99),
    (11, "http://a.example/11", "x" * 99),
    (13, "http://a.example/13", "é" * 50),
    (12, "http://a.example/12", "é" * 50),
    (14, "http://a.example/14", "long " * 1_000_000),
]
REVISITS = [(3, 3), (7, 3), (13, 12), (None, 3)]


@pytest.fixture(scope="module")
def deduplicated(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("web archives")
    pages_df = spark.createDataFrame([(*page, 0) for page in PAGES], SCHEMA).coalesce(2)
    archives_df = write_archives(pages_df, str(folder / "captured"), file_bytes=500)
    assert archives_df.count() > 2
    deduplicate_archives(archives_df, str(folder / "once"))
    return folder / "once"


def resolved(archives_df):
    rows = resolve_revisits(read_archives(archives_df, payloads=True)).collect()
    revisits = [
        (row.page_id, row.refers_to) for row in rows if row.record_type == "revisit"
    ]
    return rows, sorted(revisits, key=lambda pair: (pair[0] is None, pair))


def test_payloads_round_trip_and_duplicates_refer_to_lowest_page_id(
    spark, deduplicated
):
    rows, revisits = resolved(list_archives(spark, str(deduplicated)))
    assert revisits == REVISITS
    assert sorted((str(row.page_id), bytes(row.payload)) for row in rows) == sorted(
        (str(page_id), (html or "").encode()) for page_id, _, html in PAGES
    )
    for row in rows:
        assert row.payload_digest == hashlib.sha256(row.payload).hexdigest()
        assert row.payload_bytes == len(row.payload)
        assert (row.refers_to is None) == (row.record_type == "response")
    assert len({row.record_id for row in rows}) == len(PAGES)
    assert {row.url for row in rows if row.page_id in (4, 5)} == {"about:blank"}


def test_each_record_is_a_gzip_member_with_valid_headers(deduplicated):
    n_revisits = 0
    for path in deduplicated.iterdir():
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            remaining = decompressor.unused_data
            block = body.removesuffix(b"\r\n\r\n")
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            assert int(fields["Content-Length"]) == len(block)
            assert (
                fields["WARC-Block-Digest"]
                == f"sha256:{hashlib.sha256(block).hexdigest()}"
            )
            if fields["WARC-Type"] == "revisit":
                n_revisits += 1
                assert (
                    fields["WARC-Profile"] == IDENTICAL_PAYLOAD_PROFILE
                    and len(block) < 100
                )
                assert {
                    "WARC-Refers-To-Target-URI",
                    "WARC-Refers-To-Date",
                } <= fields.keys()
    assert n_revisits == len(REVISITS)


def test_existing_revisits_are_repointed_to_new_original(spark, deduplicated, tmp_path):
    page_df = spark.createDataFrame(
        [(1, "http://b.example/", DUPLICATE_HTML, 0)], SCHEMA
    )
    new_archives_df = write_archives(page_df, str(tmp_path / "new"))
    combined_df = new_archives_df.union(list_archives(spark, str(deduplicated)))
    _, revisits = resolved(deduplicate_archives(combined_df, str(tmp_path / "twice")))
    assert revisits == [(3, 1), (3, 1), (7, 1), (13, 12), (None, 1)]


def test_revisits_without_matching_record_id_are_resolved_by_digest(spark, tmp_path):
    payload = DUPLICATE_HTML.encode()
    sha1 = hashlib.sha1(payload).digest()
    base32_digest = f"sha1:{base64.b32encode(sha1).decode()}"

    def make_record(page_id, record_type, digest, refers_to=None):
        fields = {
            PAGE_ID_FIELD: str(page_id),
            "WARC-Payload-Digest": digest,
            "WARC-Refers-To": refers_to,
        }
        return Record.new(
            record_type,
            str(page_id),
            fields,
            payload if record_type == "response" else b"",
        )

    page_2_record = make_record(2, "response", base32_digest)
    records = [
        page_2_record,
        make_record(1, "response", base32_digest),
        make_record(3, "revisit", base32_digest),
        make_record(
            4, "revisit", f"SHA-1:{sha1.hex().upper()}", "<urn:uuid:elsewhere>"
        ),
        make_record(5, "revisit", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        make_record(
            6, "revisit", base32_digest, page_2_record.named()["warc-record-id"]
        ),
        make_record(7, "revisit", f"sha1:{'A' * 32}"),
        make_record(8, "revisit", None),
    ]
    with open(tmp_path / "crawl.warc.gz", "wb") as stream:
        write_records(stream, records, level=1)
    archives_df = list_archives(spark, str(tmp_path))
    unresolved = [(7, None), (8, None)]
    rows, revisits = resolved(archives_df)
    assert revisits == [(3, 1), (4, 1), (5, 1), (6, 2), *unresolved]
    assert all(row.payload == (payload if row.page_id < 7 else None) for row in rows)
    _, revisits = resolved(deduplicate_archives(archives_df, str(tmp_path / "once")))
    assert revisits == [(2, 1), (3, 1), (4, 1), (5, 1), (6, 1), *unresolved]


@pytest.mark.parametrize(
    "stated", [None, "", "sha1:", "sha1:AAAA", f"sha1:{'é' * 40}", "crc:00"]
)
def test_invalid_digest_normalises_to_none(stated):
    assert normalise_digest(stated) is None


def test_reads_plain_and_gzipped_archives_and_rejects_truncated_input():
    uncompressed = b"WARC/1.0\r\nNote: a\r\n b\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    for data in (uncompressed * 2, gzip.compress(uncompressed * 2)):
        records = list(read_records(io.BytesIO(data)))
        assert [(record.named()["note"], record.block) for record in records] == [
            ("a b", b"hi")
        ] * 2
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(uncompressed[:-5])))


def test_rejects_non_empty_output_folder(spark, deduplicated):
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame([], SCHEMA), str(deduplicated))


def test_empty_input_produces_no_archives(spark, tmp_path):
    archives_df = write_archives(
        spark.createDataFrame([], SCHEMA), str(tmp_path / "captured")
    )
    assert resolved(deduplicate_archives(archives_df, str(tmp_path / "once"))) == (
        [],
        [],
    )
