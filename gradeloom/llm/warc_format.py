"""Streaming reader and writer for WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension field that links a record to its source row.
PAGE_ID_FIELD = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Digest algorithms used by crawlers, and their digest sizes in bytes.
_DIGEST_BYTES = {"md5": 16, "sha1": 20, "sha256": 32, "sha512": 64}


@dataclass(frozen=True)
class Record:
    """The named fields of a record, without its ``Content-Length``, and its block."""

    fields: list[tuple[str, str]]
    block: bytes

    @classmethod
    def new(
        cls, record_type: str, name: str, fields: dict[str, str | None], block: bytes
    ) -> "Record":
        """Create a record with an id derived from ``name``, omitting fields whose value is None."""
        all_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
            **fields,
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        }
        return cls(
            [(key, value) for key, value in all_fields.items() if value is not None],
            block,
        )

    def named(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name."""
        return {key.lower(): value for key, value in self.fields}

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP header and payload. A non-HTTP block is all payload."""
        if not self.block.startswith(b"HTTP/"):
            return b"", self.block
        stream = io.BytesIO(self.block)
        while stream.readline().strip(b"\r\n"):
            pass
        return self.block[: stream.tell()], stream.read()


def normalise_digest(labelled_digest: str | None) -> str | None:
    """Convert a labelled Base32 or hex digest to ``algorithm:hex``, or None if it is unparseable."""
    label, _, value = (labelled_digest or "").rstrip("=").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_BYTES:
        return None
    size = _DIGEST_BYTES[algorithm]
    padding = "=" * (-len(value) % 8)
    try:
        is_hex = len(value) == 2 * size
        digest = (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + padding, casefold=True)
        )
    except ValueError:
        return None
    return f"{algorithm}:{digest.hex()}" if len(digest) == size else None


def write_records(stream: BinaryIO, records: Iterable[Record], level: int) -> None:
    """Write each record as a separate gzip member, so that readers can seek to any record."""
    for record in records:
        fields = [*record.fields, ("Content-Length", len(record.block))]
        header = "\r\n".join(
            ["WARC/1.1", *(f"{key}: {value}" for key, value in fields)]
        )
        record_bytes = _BLANK_LINE.join([header.encode(), record.block, b""])
        stream.write(gzip.compress(record_bytes, level, mtime=0))


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, raising if it is corrupt or truncated."""
    stream = io.BufferedReader(stream, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = _read_header_fields(stream)
        lengths = [
            int(value) for key, value in fields if key.lower() == "content-length"
        ]
        if len(lengths) != 1 or len(block := stream.read(lengths[0])) != lengths[0]:
            raise ValueError("a WARC record is cut off or has no single length")
        yield Record(
            [field for field in fields if field[0].lower() != "content-length"], block
        )


def _read_header_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            key, _, value = line.partition(":")
            fields.append((key, value.strip()))
    return fields
