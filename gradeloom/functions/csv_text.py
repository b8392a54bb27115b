"""Parse and write RFC 4180 CSV text stored in a column.

Spark's CSV reader applies one schema to all files, silently repairs malformed quoting and rewrites
line breaks inside cells. Each export has its own header and needs strict validation, so exports
are parsed with Spark's regex functions instead. The patterns never backtrack: matching takes linear
time and constant stack space, regardless of cell or file size. Runs of characters are written as
atomic groups, which Java matches about twice as fast as possessive character classes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    startswith,
    struct,
    substr,
    to_csv,
    when,
)

_BOM = b"\xef\xbb\xbf"
_QUOTED_TEXT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_CELL = rf'(?>"{_QUOTED_TEXT}"|[^",\r\n]*)'
_NON_EMPTY_CELL = rf'(?!(?:"")?(?:[,\r\n]|\z)){_CELL}'
_LINE_END = r"(?:\r?\n|\z)"
_FIRST_RECORD = rf"\A(?:\r?\n)*+({_CELL}(?:,{_CELL})*+){_LINE_END}"
_KEYED_RECORD = rf"(?:{_CELL},){{%d}}+{_NON_EMPTY_CELL}(?:,{_CELL}){{0,%d}}+"
_ALL_RECORDS = rf"\A(?:{_KEYED_RECORD}{_LINE_END}|\r?\n)*+\z"
_RECORD = r'(?>[^"\r\n]+|"[^"]*")++'
_CELL_CONTENT = rf'"?((?<="){_QUOTED_TEXT}|[^,]*)"?,'

_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def decode_file_text(content: Column) -> Column:
    """Cast file bytes to a string, stripping any byte order mark. The encoding is not validated."""
    without_bom = when(
        startswith(content, lit(_BOM)), substr(content, lit(len(_BOM) + 1))
    )
    return without_bom.otherwise(content).cast("string")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or contains only line breaks."""
    return text.isNull() | text.rlike(r"\A[\r\n]*+\z")


def extract_first_record(text: Column) -> Column:
    """Return the first non-empty record, or ``''`` if its quoting is malformed."""
    return regexp_extract(text, _FIRST_RECORD, 1)


def all_records_valid(text: Column, width: Column, key_position: Column) -> Column:
    """Check that every record has valid quoting, at most ``width`` cells and a non-empty key.

    ``key_position`` is the 1-based index of the key cell.
    """
    return rlike(
        text, format_string(_ALL_RECORDS, key_position - 1, width - key_position)
    )


def split_records(text: Column) -> Column:
    """Split correctly quoted text into records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a correctly quoted record into cells. Call ``unescape`` on a cell before using it."""
    regex_cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_CONTENT), 1)
    return when(record.contains('"'), regex_cells).otherwise(split(record, ","))


def unescape(cell: Column) -> Column:
    """Unescape the doubled quotes in a cell."""
    return replace(cell, lit('""'), lit('"'))


def join_cells(*cells: Column | str) -> Column:
    """Serialise cells as one CSV record that round-trips exactly."""
    return to_csv(struct(*cells), _WRITE_OPTIONS)
