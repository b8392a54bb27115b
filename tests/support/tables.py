"""Write raw tables and exports from Python rows, and compare results with expected rows."""

import csv
import io
import math
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gradeloom.sources.warehouse import RAW_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
DEFAULT_TIMESTAMP = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
_DEFAULTS = {
    "exam_id": 1,
    "submitted_at": DEFAULT_TIMESTAMP,
    "uploaded_at": DEFAULT_TIMESTAMP,
    "held_on": date(2024, 5, 1),
}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write a raw table to one Parquet file, filling missing columns with defaults or nulls."""
    columns = [column.split() for column in RAW_SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([_DEFAULTS | row for row in rows], schema), path
    )


def write_warehouse(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables, leaving unspecified tables empty."""
    for table in RAW_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_table(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def csv_bytes(rows: list[list], **dialect) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def run_sql(folder: str, query: str) -> list[dict]:
    """Run a query in an in-memory DuckDB database with the raw tables registered as views."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles to nine decimal places."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    def decimal_to_float(value):
        return float(value) if isinstance(value, Decimal) else value

    def floats_last_key(row: dict):
        values = list(row.values())
        exact_values = [
            float if isinstance(value, float) else value for value in values
        ]
        return repr(exact_values), [
            value for value in values if isinstance(value, float)
        ]

    normalised_rows = [
        {name: decimal_to_float(row[name]) for name in sorted(row)} for row in rows
    ]
    return sorted(normalised_rows, key=floats_last_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1.5e-9)
    return actual == expected


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_csv(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def read_partitioned_document(folder: Path | str, stem: str) -> str:
    """Read a Markdown document by concatenating its part files in filename order."""
    paths = sorted(Path(str(folder).removeprefix("file:")).glob(f"{stem}.part-*.md"))
    return b"".join(path.read_bytes() for path in paths).decode()
