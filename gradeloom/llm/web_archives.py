"""Write, read and deduplicate web archives (WARC), and resolve their revisit records.

A set of archives is a DataFrame with one ``archive`` URI per row. Tasks stream their files record
by record. Deduplication shuffles only headers, keyed by payload digest; each file is then
rewritten by a single task, so payloads are never shuffled.
"""

import hashlib
import posixpath
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeloom.llm.tables import OperatorInput, shuffle_partitions, materialize
from gradeloom.llm.texts import BATCH_BYTES, slice_by_bytes
from gradeloom.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    PAGE_ID_FIELD,
    Record,
    normalise_digest,
    read_records,
    write_records,
)
from gradeloom.operators.skew import lookup_join
from gradeloom.sources.files import to_arrow_uri, whole_file
from gradeloom.workspace import list_folder

_HEADER_SCHEMA = (
    "archive string, ordinal long, record_id string, record_type string, page_id long, url string, "
    "date string, payload_digest string, payload_bytes long, refers_to_record string, "
    "stated_digest string"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WARCINFO_BLOCK = b"software: gradeloom\r\nformat: WARC File Format 1.1\r\n"
# Header fields that link a revisit record to the original response.
_REFERS_TO_FIELDS = {
    "record_id": "WARC-Refers-To",
    "url": "WARC-Refers-To-Target-URI",
    "date": "WARC-Refers-To-Date",
}
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_HEADER_BYTES = 1024
# These header fields describe a record's own block, so they are not copied to a revisit.
_RECORD_SPECIFIC_FIELDS = {
    "warc-type",
    "warc-record-id",
    "warc-block-digest",
    "warc-payload-digest",
}


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``.warc`` and ``.warc.gz`` files in ``folder``, non-recursively."""
    root = to_arrow_uri(spark, folder)
    names = [
        name
        for name in list_folder(spark, folder)
        if name.endswith((".warc", ".warc.gz"))
    ]
    return spark.createDataFrame(
        [(f"{root}/{quote(name)}",) for name in names], "archive string"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 1,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one response record per row, including duplicates, and return the archives.

    The payload is the UTF-8 encoded page; null is treated as empty. A null URL becomes
    ``about:blank``, and characters that are invalid in a URI are percent-encoded. A null id is
    omitted from its record. Empty input produces no archives. Pages are never truncated, and
    writing one takes a few times its size in memory.

    Args:
        folder: a new or empty folder accessible to all executors.
        captured_at: the timestamp for all records; defaults to the current time.
        file_bytes: the uncompressed size at which to roll over to a new file.
        level: the gzip compression level.
    """
    root = _prepare_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"{root}/pages-{TaskContext.get().partitionId():06d}"
        records = _build_response_records(batches, prefix, date)
        for file_index, first_record in enumerate(records):
            file_records = _take_up_to_bytes(file_bytes, chain([first_record], records))
            yield _write_archive(
                f"{prefix}-{file_index:04d}.warc.gz", file_records, date, level
            )

    source = OperatorInput(pages, (), ())
    payloads_df = source.select(
        page_id=source[id_col].cast("long"),
        url=source[url_col].cast("string"),
        payload=source[html_col].cast("binary"),
    )
    return materialize(payloads_df.mapInArrow(write_partition, "archive string"))


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """Read the response and revisit records from ``archives``, skipping other record types.

    Returns:
        One row per record, with ``archive``, ``ordinal`` (its position in the archive),
        ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``refers_to_record`` and
        ``stated_digest`` (the payload digest from its header, as ``algorithm:hex``). Responses
        also have ``payload_digest`` (the hex SHA-256 of the bytes read), ``payload_bytes`` and, if
        ``payloads`` is set, ``payload``.
    """
    schema = _HEADER_SCHEMA + ", payload binary" * payloads
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for row in _read_record_headers(archive, payloads):
                rows.append(row)
                buffered_bytes += _HEADER_BYTES + len(row.get("payload", b""))
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    n_partitions = shuffle_partitions(archives.sparkSession)
    return (
        archives.select("archive")
        .repartition(n_partitions)
        .mapInArrow(read_partition, schema)
    )


def deduplicate_archives(
    archives: DataFrame, folder: str, min_bytes: int = 100, level: int = 1
) -> DataFrame:
    """Copy archives to a new or empty ``folder``, replacing duplicate payloads with revisits.

    Among responses with identical payloads of at least ``min_bytes``, the one with the smallest
    page id is kept as the canonical response. Null page ids sort last, and ties are broken by
    date, then by archive and ordinal. The duplicates become revisits that refer to it, with a new
    id, length and digests. Existing revisits are updated to refer to the canonical response; all
    other records are copied unchanged.

    Returns:
        The deduplicated archives.
    """
    spark = archives.sparkSession
    root = _prepare_output_folder(spark, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    headers = resolve_revisits(read_archives(archives)).where(
        col("payload_bytes") >= min_bytes
    )
    originals = (
        headers.groupBy("payload_digest")
        .agg(
            F.min(
                when(col("record_type") == "response", _canonical_response_order())
            ).alias("original"),
            F.count("*").alias("n_records"),
        )
        .where(col("n_records") > 1)
    )
    revisits = (
        lookup_join(headers, originals, ["payload_digest"])
        .where("archive != original.archive OR ordinal != original.ordinal")
        .select(
            "archive",
            "ordinal",
            "payload_digest",
            *(f"original.{f}" for f in _REFERS_TO_FIELDS),
        )
    )

    def rewrite_archive(archive_table, replacements):
        archive = archive_table["archive"][0].as_py()
        # Archives from different folders may share a file name, so append a hash of the URI.
        stem = posixpath.basename(archive).partition(".warc")[0]
        output_uri = (
            f"{root}/{stem}-{hashlib.sha256(archive.encode()).hexdigest()[:16]}.warc.gz"
        )
        records = _replace_with_revisits(archive, output_uri, replacements)
        return pa.table(_write_archive(output_uri, records, date, level))

    archive_groups, revisit_groups = (
        df.repartition(shuffle_partitions(spark), "archive").groupBy("archive")
        for df in (archives.select("archive"), revisits)
    )
    return materialize(
        archive_groups.cogroup(revisit_groups).applyInArrow(
            rewrite_archive, "archive string"
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill the payload columns of each revisit from ``read_archives`` using its original response.

    Revisits are matched by record id first. If that reference is missing or not in ``records``,
    they fall back to the first response matching their stated payload digest, using the same
    ordering as ``deduplicate_archives``.

    Adds ``refers_to``, the page id of the matched response, which is null for response records.
    Unmatched revisits have nulls in ``refers_to`` and the payload columns.
    """
    records = materialize(records)
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    responses = records.where(col("record_type") == "response")
    revisits = records.where(col("record_type") == "revisit").drop(*payload_cols)
    payload_struct = struct(col("page_id").alias("refers_to"), *payload_cols)

    def find_originals(
        revisits_df: DataFrame, join_key: str, key_expr: Column
    ) -> DataFrame:
        keyed_responses = responses.withColumn(join_key, key_expr)
        referenced = lookup_join(
            keyed_responses,
            revisits_df.select(join_key).distinct(),
            [join_key],
            "left_semi",
        )
        canonical = referenced.groupBy(join_key).agg(
            min_by(payload_struct, _canonical_response_order()).alias("lent")
        )
        return canonical.select(join_key, "lent.*")

    originals_by_id = materialize(
        find_originals(revisits, "refers_to_record", col("record_id"))
    )
    resolved = lookup_join(revisits, originals_by_id, ["refers_to_record"])
    unmatched = lookup_join(
        revisits, originals_by_id, ["refers_to_record"], "left_anti"
    )
    if not unmatched.isEmpty():
        digests = array("stated_digest", concat(lit("sha256:"), "payload_digest"))
        originals_by_digest = find_originals(
            unmatched, "stated_digest", explode(array_distinct(digests))
        )
        resolved = resolved.unionByName(
            lookup_join(unmatched, originals_by_digest, ["stated_digest"], "left")
        )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _canonical_response_order() -> Column:
    """Return a sort key that puts the canonical response first among duplicates."""
    page_id_is_null = col("page_id").isNull()
    return struct(
        page_id_is_null, "page_id", "date", "archive", "ordinal", "record_id", "url"
    )


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return to_arrow_uri(spark, folder)


def _build_response_records(
    batches: Iterable[pa.RecordBatch], prefix: str, date: str
) -> Iterator[Record]:
    record_counter = count()
    for batch in batches:
        for chunk in slice_by_bytes(batch["payload"]):
            for page_id, url, payload in zip(*batch[chunk].to_pydict().values()):
                payload = payload or b""
                fields = {
                    "WARC-Date": date,
                    "WARC-Target-URI": quote(
                        url or _PLACEHOLDER_URL, safe=_URL_SAFE_CHARS
                    ),
                    PAGE_ID_FIELD: None if page_id is None else str(page_id),
                    "Content-Type": "application/http; msgtype=response",
                    "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
                }
                block = _HTTP_HEADER % len(payload) + payload
                yield Record.new(
                    "response", f"{prefix}#{date}/{next(record_counter)}", fields, block
                )


def _take_up_to_bytes(n_bytes: int, records: Iterator[Record]) -> Iterator[Record]:
    """Yield records until their total block size reaches or exceeds ``n_bytes``."""
    for record in records:
        yield record
        n_bytes -= len(record.block)
        if n_bytes <= 0:
            return


def _write_archive(
    archive: str, records: Iterable[Record], date: str, level: int
) -> pa.RecordBatch:
    """Write an archive with a leading warcinfo record. A retry overwrites the entire file."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(archive)
    fields = {
        "WARC-Date": date,
        "WARC-Filename": posixpath.basename(path),
        "Content-Type": "application/warc-fields",
    }
    warcinfo = Record.new("warcinfo", f"{archive}#{date}", fields, _WARCINFO_BLOCK)
    with whole_file(file_system, path) as stream:
        write_records(stream, chain([warcinfo], records), level)
    return pa.record_batch({"archive": [archive]})


def _read_archive_records(archive: str) -> Iterator[Record]:
    file_system, path = pyarrow.fs.FileSystem.from_uri(archive)
    with file_system.open_input_stream(path, compression=None) as stream:
        try:
            yield from read_records(stream)
        except (ValueError, EOFError) as error:
            raise ValueError(f"{archive} is damaged: {error}") from error


def _read_record_headers(archive: str, payloads: bool) -> Iterator[dict]:
    for ordinal, record in enumerate(_read_archive_records(archive)):
        fields = record.named()
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        page_id = fields.get(PAGE_ID_FIELD.lower())
        row = {
            "archive": archive,
            "ordinal": ordinal,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields["warc-type"],
            "page_id": int(page_id) if page_id else None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to_record": fields.get("warc-refers-to"),
            "stated_digest": normalise_digest(fields.get("warc-payload-digest")),
        }
        if row["record_type"] == "response":
            payload = record.http_parts()[1]
            row["payload_digest"] = hashlib.sha256(payload).hexdigest()
            row["payload_bytes"] = len(payload)
            if payloads:
                row["payload"] = payload
        yield row


def _replace_with_revisits(
    archive: str, output_uri: str, replacements: pa.Table
) -> Iterator[Record]:
    """Yield an archive's records, converting those listed in ``replacements`` to revisits."""
    index_by_ordinal = {
        ordinal: index
        for index, ordinal in enumerate(replacements["ordinal"].to_pylist())
    }
    for ordinal, record in enumerate(_read_archive_records(archive)):
        if ordinal not in index_by_ordinal:
            yield record
            continue
        (original,) = replacements.slice(index_by_ordinal[ordinal], 1).to_pylist()
        fields = {
            **{
                key: value
                for key, value in record.fields
                if key.lower() not in _RECORD_SPECIFIC_FIELDS
            },
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Payload-Digest": f"sha256:{original['payload_digest']}",
            **{field: original[name] for name, field in _REFERS_TO_FIELDS.items()},
        }
        yield Record.new(
            "revisit", f"{output_uri}#{ordinal}", fields, record.http_parts()[0]
        )
