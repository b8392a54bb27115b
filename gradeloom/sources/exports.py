"""Validate wide CSV exports and unpivot them to long format, using each file's own header.

The input is any DataFrame with one file per row in ``csv_bytes``. Validation and unpivoting are
narrow transformations: they need no shuffle, no Python UDFs and no prior knowledge of the headers.
``key`` names the column that identifies a file and is propagated to every row derived from it.
"""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    array_repeat,
    col,
    concat,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    is_valid_utf8,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from gradeloom.export_format import (
    ATTEMPT_HEADERS,
    ITEM_FIELDS,
    OPTIONAL_ITEM_FIELDS,
    RESPONSE_FIELDS,
)
from gradeloom.functions import cells, csv_text
from gradeloom.operators.normalise import is_valid, filter_valid_attempts

_VALID_VERDICT = "sound"
_ITEM_HEADER_PATTERN = rf"(?s)\A{ITEM_FIELDS['item_name']} \[(.+)\]\z"
_PER_ITEM_FIELDS = ITEM_FIELDS | RESPONSE_FIELDS
_REQUIRED_ITEM_HEADERS = [
    _PER_ITEM_FIELDS[name]
    for name in _PER_ITEM_FIELDS
    if name not in OPTIONAL_ITEM_FIELDS
]
_FIELD_PARSERS = {
    "points": cells.number,
    "max_points": cells.number,
    "display_time": cells.number,
    "presented_order": cells.whole_number,
    "marked": cells.is_marked,
}


def check(
    uploads_df: DataFrame, required_fields: Iterable[str] | None = None
) -> DataFrame:
    """Validate each file, adding its ``verdict`` and related metrics.

    The verdict is the first match among ``empty``, ``not_utf8``, ``bad_header`` (malformed quoting
    or a duplicate column name), ``missing_column``, ``bad_record`` (malformed quoting, too many
    cells or no candidate id) and ``sound`` (valid). ``n_missing`` and ``first_missing`` are set for
    files with missing columns, and ``n_items`` and ``n_records`` for valid files.

    Args:
        uploads_df: the files to validate.
        required_fields: the attempt fields a file must contain. Defaults to all attempt fields,
            plus the required columns of every item the file declares.
    """
    text = col("text")
    header = col("header")
    missing = col("missing")
    id_position = array_position(header, ATTEMPT_HEADERS["candidate_id"])
    has_duplicate_columns = size(array_distinct(header)) < size(header)
    verdict = (
        when(csv_text.is_blank(text), "empty")
        .when(~is_valid_utf8(text), "not_utf8")
        .when((col("header_line") == "") | has_duplicate_columns, "bad_header")
        .when(size(missing) > 0, "missing_column")
        .when(
            ~csv_text.all_records_valid(text, size(header), id_position), "bad_record"
        )
        .otherwise(_VALID_VERDICT)
    )
    files_df = _with_columns_evaluated_once(
        _with_header(uploads_df),
        missing=array_except(_required_headers(required_fields), header),
    )
    has_missing_columns = col("verdict") == "missing_column"
    n_records = size(csv_text.split_records(text)).cast("long") - 1
    return _with_columns_evaluated_once(files_df, verdict=verdict).select(
        *uploads_df.columns,
        "verdict",
        when(has_missing_columns, size(missing)).alias("n_missing"),
        when(has_missing_columns, array_min(missing)).alias("first_missing"),
        when(is_valid_upload(), size("item_ids")).alias("n_items"),
        when(is_valid_upload(), n_records).alias("n_records"),
    )


def is_valid_upload() -> Column:
    """Return whether a file passed validation in ``check``."""
    return col("verdict") == _VALID_VERDICT


def sound(uploads_df: DataFrame) -> DataFrame:
    """Return the uploads that pass validation. The functions below require valid files."""
    return check(uploads_df).filter(is_valid_upload()).select(*uploads_df.columns)


def parse_text_records(files_df: DataFrame, key: str) -> DataFrame:
    """Parse the header (``row_no`` 0) and records into ``cells``, null-padded to header width."""
    lines_df = _parse_lines(
        _with_header(files_df).withColumn("width", size("header")), key, "width"
    )
    values = transform("cells", lambda cell: cells.text(csv_text.unescape(cell)))
    padding = array_repeat(lit(None).cast("string"), col("width") - size("cells"))
    return lines_df.select(key, "row_no", concat(values, padding).alias("cells"))


def parse_declared_items(files_df: DataFrame, key: str) -> DataFrame:
    """Return the items each header declares, in order, with flags for their optional columns."""
    flag_to_field = {
        "has_goal": "learning_goal",
        "has_unit": "unit",
        "has_keywords": "keywords",
    }
    fields = [ITEM_FIELDS[name] for name in flag_to_field.values()]
    items_df = _with_item_layouts(_with_header(files_df), fields).select(
        key, inline("item_layouts")
    )
    flag_cols = {
        flag: col("layout")[index].isNotNull()
        for index, flag in enumerate(flag_to_field)
    }
    return items_df.withColumns(flag_cols).drop("layout")


def records(
    files_df: DataFrame, key: str, with_items: bool = True, with_header: bool = False
) -> DataFrame:
    """Return one row per record, with its ``cells`` and the column index of each field.

    The result is the input to ``attempts`` and, if ``with_items`` is set, to
    ``extract_item_observations`` and ``responses``; ``unpivot`` produces all three in a single pass
    over the files. ``with_header`` includes the header as ``row_no`` 0, so that a file without
    records still produces a row.
    """
    layout = _transform_names(
        ATTEMPT_HEADERS.values(),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )
    files_df = _with_columns_evaluated_once(_with_header(files_df), layout=layout)
    layout_cols = ["layout"]
    if with_items:
        files_df = _with_item_layouts(files_df, _PER_ITEM_FIELDS.values())
        layout_cols.append("item_layouts")
    return _parse_lines(files_df, key, *layout_cols).filter(
        col("row_no") >= (0 if with_header else 1)
    )


def attempts(records_df: DataFrame, key: str, *extra_cols: Column) -> DataFrame:
    """Return one row per record with typed attempt fields; fields missing from a file are null."""
    return records_df.select(
        key, "row_no", *map(_attempt_value, ATTEMPT_HEADERS), *extra_cols
    )


def has_marks() -> Column:
    """Return whether a ``records`` row has any marked response."""
    return exists("item_layouts", lambda item: _item_value("marked", item))


def marks() -> Column:
    """Return the ``item_id`` and ``points`` of each marked response in a ``records`` row."""
    marked_items = F.filter("item_layouts", lambda item: _item_value("marked", item))
    return transform(
        marked_items,
        lambda item: struct(
            item["item_id"].alias("item_id"), _item_value("points", item)
        ),
    )


def extract_item_observations(records_df: DataFrame, key: str) -> DataFrame:
    """Extract the item metadata for each valid record and declared item."""
    valid_df = filter_valid_attempts(records_df.select("*", _attempt_value("outcome")))
    return valid_df.withColumn("item", explode("item_layouts")).select(
        key, "row_no", "item.item_id", "item.item_pos", *map(_item_value, ITEM_FIELDS)
    )


def responses(records_df: DataFrame, key: str) -> DataFrame:
    """Return one row per record and declared item, even if not shown, unanswered or invalid."""
    with_candidate_df = records_df.select("*", _attempt_value("candidate_id"))
    return with_candidate_df.withColumn("item", explode("item_layouts")).select(
        key,
        "row_no",
        "item.item_id",
        "candidate_id",
        *map(_item_value, RESPONSE_FIELDS),
    )


def unpivot(records_df: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Unpivot ``records`` into a single long table to materialise and pass to ``split``.

    Each record produces one ``attempt`` row and one row per item. Item rows contain the response
    and, if the attempt is valid, the item's ``description``. A header produces a single row with
    neither attempt nor item data.
    """
    is_record = col("row_no") > 0
    item = col("item")
    attempt_and_item_entries = when(is_record, array_prepend("item_layouts", lit(None)))
    attempt = struct(*(_attempt_cell(name).alias(name) for name in ATTEMPT_HEADERS))
    description = struct(*(_item_cell(name, item).alias(name) for name in ITEM_FIELDS))
    with_candidate_df = records_df.select(
        "*", *map(_attempt_value, ("candidate_id", "outcome"))
    )
    return with_candidate_df.withColumn(
        "item", explode_outer(attempt_and_item_entries)
    ).select(
        *passthrough_cols,
        "row_no",
        when(is_record & item.isNull(), attempt).alias("attempt"),
        "item.item_id",
        "item.item_pos",
        when(item.isNotNull() & is_valid(), description).alias("description"),
        "candidate_id",
        *map(_item_value, RESPONSE_FIELDS),
    )


def split(unpivoted_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the output of ``unpivot`` into attempts, item observations and responses.

    Identical item observations are deduplicated, keeping the highest ``row_no``.
    """
    item_key_cols = [key, "item_id", "item_pos"]
    descriptions_df = unpivoted_df.filter("description IS NOT NULL").select(
        *item_key_cols, "row_no", "description.*"
    )
    observations_df = descriptions_df.groupBy(*item_key_cols, *ITEM_FIELDS).agg(
        F.max("row_no").alias("row_no")
    )
    attempts_df = unpivoted_df.filter("item_id IS NULL AND row_no > 0").select(
        key, "row_no", "attempt.*"
    )
    responses_df = unpivoted_df.filter("item_id IS NOT NULL")
    return (
        attempts_df.withColumns(
            {name: _parse_cell(name, col(name)) for name in ATTEMPT_HEADERS}
        ),
        observations_df.withColumns(
            {name: _parse_cell(name, col(name)) for name in ITEM_FIELDS}
        ),
        responses_df.select(key, "row_no", "item_id", "candidate_id", *RESPONSE_FIELDS),
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimiser inlines an ordinary projection into the filters and lambdas that reference it.
    A generator prevents this, even one that yields a single row.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df


def _with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's ``text``, ``header_line``, parsed ``header`` and declared ``item_ids``."""
    declared_item_ids = transform(
        "header", lambda name: regexp_extract(name, _ITEM_HEADER_PATTERN, 1)
    )
    return _with_columns_evaluated_once(
        files_df.withColumn("text", csv_text.decode_file_text(col("csv_bytes"))),
        header_line=csv_text.extract_first_record(col("text")),
        header=transform(csv_text.split_cells(col("header_line")), csv_text.unescape),
        item_ids=array_remove(declared_item_ids, ""),
    )


def _transform_names(names: Iterable[str], func: Callable[..., Column]) -> Column:
    return transform(lit(list(names)), func)


def _item_header(field: Column, item_id: Column) -> Column:
    return concat(field, lit(" ["), item_id, lit("]"))


def _required_headers(required_fields: Iterable[str] | None) -> Column:
    if required_fields is not None:
        return lit(
            [ATTEMPT_HEADERS[name] for name in ("candidate_id", *required_fields)]
        )
    item_headers = transform(
        "item_ids",
        lambda item_id: _transform_names(
            _REQUIRED_ITEM_HEADERS, lambda field: _item_header(field, item_id)
        ),
    )
    return concat(lit(list(ATTEMPT_HEADERS.values())), flatten(item_headers))


def _with_item_layouts(files_df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Add ``item_layouts``: each item's id, position and column index per field (null if absent).

    Header columns are grouped by field first, to avoid scanning the full header for every lookup.
    """

    def build_index_map(field: Column) -> Column:
        return map_from_entries(
            F.filter("numbered", lambda entry: entry["name"].startswith(field))
        )

    def build_item_layout(item_id: Column, item_index: Column) -> Column:
        def get_column_index(field: Column, field_index: Column) -> Column:
            return try_element_at(
                get("by_field", field_index), _item_header(field, item_id)
            )

        layout = _transform_names(fields, get_column_index).alias("layout")
        return struct(
            item_id.alias("item_id"), (item_index + 1).alias("item_pos"), layout
        )

    return _with_columns_evaluated_once(
        files_df,
        numbered=transform(
            "header", lambda name, index: struct(name.alias("name"), index)
        ),
        by_field=_transform_names(fields, build_index_map),
        item_layouts=transform("item_ids", build_item_layout),
    )


def _parse_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the ``row_no`` and escaped ``cells`` of the header and of every record."""
    numbered_lines = posexplode(csv_text.split_records(col("text"))).alias(
        "row_no", "line"
    )
    lines_df = _with_columns_evaluated_once(
        files_df.select(*passthrough_cols, numbered_lines),
        cells=csv_text.split_cells(col("line")),
    )
    return lines_df.select(*passthrough_cols, col("row_no").cast("long"), "cells")


def _attempt_cell(name: str) -> Column:
    return get("cells", col("layout")[list(ATTEMPT_HEADERS).index(name)])


def _item_cell(name: str, item: Column) -> Column:
    return get("cells", item["layout"][list(_PER_ITEM_FIELDS).index(name)])


def _attempt_value(name: str) -> Column:
    return _parse_cell(name, _attempt_cell(name))


def _item_value(name: str, item: Column | None = None) -> Column:
    return _parse_cell(name, _item_cell(name, col("item") if item is None else item))


def _parse_cell(name: str, cell: Column) -> Column:
    """Unescape ``cell`` and parse it to the data type of field ``name``."""
    return _FIELD_PARSERS.get(name, cells.text)(csv_text.unescape(cell)).alias(name)
