"""Export each exam's scores as a wide attempt-by-question CSV matrix for external tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    regexp_extract,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    url_decode,
)

from gradeloom.functions import cells, csv_text
from gradeloom.functions import markdown as md
from gradeloom.functions.arithmetic import coalesce_zero
from gradeloom.model import ATTEMPT_KEY, EXAM_KEY, ITEM_KEY, POINTS_TYPE
from gradeloom.operators.ranking import with_position
from gradeloom.operators.scores import join_marked_responses
from gradeloom.operators.skew import lookup_join, row_number_within
from gradeloom.reports import parts
from gradeloom.sources.files import partition_file_path, read_files, replace_files
from gradeloom.workspace import materialise

# Attempt-level columns that precede the per-question columns.
_LEADING_COLUMNS = ("row_no", "candidate_id", "outcome", "points")


def write_score_matrices(
    attempts: DataFrame,
    items: DataFrame,
    responses: DataFrame,
    output_dir: str,
    part_size: int = parts.PART_SIZE,
) -> DataFrame:
    """Write ``exam_id=<id>/matrix.part-*.csv`` and return the records read back from those files.

    Records are deduplicated and sorted by ``row_no``. The attempt columns are followed by one
    column per question, in exam order and named by ``item_id``. A cell holds the points of the
    marked response, 0 if it earned none, and is empty if there is no marked response. Every part
    file includes the header, so it can be read on its own, and no task holds more than
    ``part_size`` records.

    Returns:
        One row per attempt with its ``candidate_id``, ``outcome``, exported ``points`` and
        ``item_points``.
    """
    item_slots = items.select(
        *ITEM_KEY, row_number_within(EXAM_KEY, ["item_pos", "item_id"]).alias("slot")
    )
    item_header = md.join_in_order(
        csv_text.join_cells("item_id"), "slot", separator=","
    )
    layouts = item_slots.groupBy(*EXAM_KEY).agg(
        count("*").alias("n_items"), item_header.alias("names")
    )
    mark = struct("slot", coalesce_zero("points").alias("points"))
    sorted_marks = sort_array(collect_set(mark)).alias("marks")
    marks = (
        join_marked_responses(item_slots, responses)
        .groupBy(*ATTEMPT_KEY)
        .agg(sorted_marks)
    )
    score_cells = marks.select(
        *ATTEMPT_KEY, _format_score_cells(), array_max("marks.slot").alias("n_filled")
    )

    distinct_attempts = attempts.select(*EXAM_KEY, *_LEADING_COLUMNS).distinct()
    numbered = with_position(distinct_attempts, EXAM_KEY, ["row_no"], sized_by=attempts)
    leading_cells = csv_text.join_cells(
        *_LEADING_COLUMNS[:-1], md.points(col("points"))
    )
    padding = repeat(
        lit(","), (coalesce_zero("n_items") - coalesce_zero("n_filled")).cast("int")
    )
    part_bodies = (
        lookup_join(
            numbered.join(score_cells, ATTEMPT_KEY, "left"),
            layouts.drop("names"),
            EXAM_KEY,
            "left",
        )
        .groupBy(*EXAM_KEY, parts.run_of(col("position"), part_size).alias("part_no"))
        .agg(
            md.join_in_order(
                concat_ws("", leading_cells, "cells", padding), "row_no"
            ).alias("records")
        )
    )
    header = concat_ws(",", lit(",".join(_LEADING_COLUMNS)), "names")
    files = materialise(
        lookup_join(part_bodies, layouts, EXAM_KEY, "left").select(
            col("exam_id").alias("owner"),
            partition_file_path("exam_id", parts.part_file("matrix", "csv")).alias(
                "path"
            ),
            md.lines(header, col("records"), "").alias("content"),
        )
    )
    replace_files(files, files, output_dir, "matrix")
    exam_id = col("exam_id").cast(attempts.schema["exam_id"].dataType)
    return read_score_matrices(files, output_dir).withColumn("exam_id", exam_id)


def read_score_matrices(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse the matrix part file at each ``path`` under ``output_dir``. Exam ids are strings."""
    lines = posexplode(csv_text.split_records(col("content").cast("string")))
    exam_id = url_decode(regexp_extract("path", "^exam_id=([^/]*)", 1)).alias("exam_id")
    records = (
        read_files(files, output_dir)
        .select(exam_id, "content")
        .select(*EXAM_KEY, lines)
    )
    records = records.filter("pos > 0").withColumn(
        "cells", csv_text.split_cells(col("col"))
    )
    row_no, candidate_id, outcome, points = (
        csv_text.unescape(col("cells")[index]) for index in range(len(_LEADING_COLUMNS))
    )
    item_cells = F.slice("cells", len(_LEADING_COLUMNS) + 1, size("cells"))
    return records.select(
        *EXAM_KEY,
        row_no.cast("long").alias("row_no"),
        candidate_id.alias("candidate_id"),
        cells.text(outcome).alias("outcome"),
        _parse_points(points).alias("points"),
        transform(item_cells, _parse_points).alias("item_points"),
    )


def _format_score_cells() -> Column:
    """Format the sorted ``marks`` as comma-prefixed CSV cells, leaving skipped slots empty."""

    def format_cell(mark: Column, index: Column) -> Column:
        n_commas = mark["slot"] - coalesce_zero(get("marks", index - 1)["slot"])
        return concat(repeat(lit(","), n_commas.cast("int")), md.points(mark["points"]))

    return array_join(transform("marks", format_cell), "").alias("cells")


def _parse_points(cell: Column) -> Column:
    return cells.text(cell).cast(POINTS_TYPE)
