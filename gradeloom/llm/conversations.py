"""Repair conversation structure with minimum-cost edits and record an audit trail.

Spark sorts each conversation's rows and detects their faults. Only the role initials and the faults
are sent to Python, where a branch-and-bound search (``route_search``) chooses the edits; Spark
then applies them to the texts.

A conversation of more than ``part_rows`` rows is split into parts, so that no task has to hold all
of it. The same search finds each part's best edits between any two states, then the best path
across the parts, which fixes each part's start and goal states. The result is identical to a single
search over the whole conversation.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    try_sum,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gradeloom.llm import turn_edits
from gradeloom.llm.tables import column_named, materialize, make_arrow_table_builder
from gradeloom.llm.turn_edits import (
    BLANK,
    DONE,
    DUPLICATE,
    FAULTS,
    START,
    TRUNCATED,
    EditCosts,
)
from gradeloom.operators.ranking import with_position
from gradeloom.operators.skew import repartition_for_expansion, lookup_join

METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = list(".!?")
# Allowed pairs of consecutive role initials.
_VALID_ROLE_PAIRS = ["su", "ua", "au"]
# Each part of a long conversation is searched for every pair of states, so keep parts short.
_CUT_ROWS = 64
_SORT_COLUMNS = ["turn", "role", "text"]
_PART_KEY = ["conversation", "part"]
_REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, plan: array<struct<place: int, role: string>>>"
)
_TRANSITIONS_SCHEMA = (
    "array<struct<label: string, cost: long, source: int, target: int>>"
)
_BOUNDARY_STATES_SCHEMA = "array<struct<start: int, goal: int>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_rows: int = 512,
    id_col: str = "conv_id",
) -> DataFrame:
    """Edit each conversation into an optional system turn followed by user/assistant pairs.

    Rows are ordered by ``turn``, nulls first, with ties broken by ``role`` and then ``text``. A null
    role or text is treated as empty, and rows with a null id form one conversation. Other columns
    are ignored. A row's fault is the first that applies: *blank* (whitespace only), *duplicate* (the
    same role and text occurred earlier, as with a repeated row) or *truncated* (it does not end in
    one of ``.!?``). Texts of any length are checked in full; a task holds ``part_rows`` at a time.

    Each row is kept (``K``), reassigned the expected role (``R``) or deleted (``D``), and empty turns
    can be inserted (``I``). Blank and duplicate rows are always deleted. Among minimum-cost edit
    sequences, the one whose codes sort first in ASCII is chosen. Empty input gives empty output.

    Returns:
        One row per ``conv_id`` and ``part`` (zero-based, out of ``n_parts``) with ``gaps`` (the count
        of skipped turn numbers), the count of each fault, ``illegal`` (the count of invalid role
        transitions), the ``cost``, the edit codes as ``audit``, and the repaired ``turns``. Each of
        those has its original ``turn`` (null if inserted), its ``role`` and its ``text``.
    """
    if part_rows < 2:
        raise ValueError("a part must have room for two rows")
    rows = turns.select(
        struct(column_named(id_col).alias("conv_id")).alias("conversation"),
        col("turn").cast("long"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in _SORT_COLUMNS[1:]
        ),
    )
    long_convs = materialize(
        rows.groupBy("conversation").count().where(col("count") > part_rows)
    )
    max_rows = long_convs.agg(F.max("count")).first()[0]
    if max_rows is None:
        return _repair_parts(_build_single_part(rows), costs)
    short_rows, long_rows = (
        lookup_join(rows, long_convs, ["conversation"], how)
        for how in ("anti", "inner")
    )
    parts = _split_into_parts(long_rows, max_rows, min(part_rows, _CUT_ROWS), costs)
    return _repair_parts(_build_single_part(short_rows), costs).union(
        _repair_parts(parts, costs)
    )


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output into per-conversation metrics and a full ``audit``.

    ``repaired_sha256`` is the hash of the conversation's ``role:text`` lines. Partial hashes cannot
    be combined, so the parts of a long conversation are streamed through the hash in order.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    texts = parts.withColumn("text", array_join(lines, "\n")).drop("turns")
    single_part = texts.where("n_parts = 1").select(
        "conv_id", *METRIC_COLUMNS, "audit", sha2("text", 256).alias("repaired_sha256")
    )
    build_table = make_arrow_table_builder(single_part.schema.toNullable())

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_parts in groupby(rows, lambda row: row["conv_id"]):
            report, audits, digest, separator = (
                dict.fromkeys(METRIC_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for row in conv_parts:
                report = {name: total + row[name] for name, total in report.items()}
                audits.append(row["audit"])
                if row["text"]:
                    digest.update(f"{separator}{row['text']}".encode())
                    separator = "\n"
            report.update(
                conv_id=conv_id,
                audit="".join(audits),
                repaired_sha256=digest.hexdigest(),
            )
            yield from build_table(
                {name: [value] for name, value in report.items()}
            ).to_batches()

    multi_part = (
        texts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(
        multi_part.mapInArrow(merge_parts, single_part.schema.toNullable())
    )


def _build_single_part(rows: DataFrame) -> DataFrame:
    rows = rows.withColumns({"seen": lit(False), "before": lit(None)})
    parts = _with_default_boundary_states(_detect_faults(rows, ["conversation"]))
    return parts.selectExpr("*", "0L AS part", "1L AS n_parts")


def _split_into_parts(
    rows: DataFrame, max_rows: int, part_rows: int, costs: EditCosts
) -> DataFrame:
    """Split conversations into parts with boundary states. Rows need their conversation's ``count``."""
    position = col("position")
    numbered = with_position(rows, ["conversation"], _SORT_COLUMNS).withColumns(
        {
            "part": expr(f"(position - 1) div {part_rows}"),
            "digest": unhex(sha2(concat(sha2("role", 256), "text"), 256)),
        }
    )
    numbered = materialize(numbered)
    dedup_key = ["conversation", "digest"]
    part_ranges = numbered.groupBy(*dedup_key).agg(
        F.min("part").alias("first"), F.max("part").alias("last")
    )
    boundary_turns = numbered.where(position % part_rows == 0).select(
        "conversation", (col("part") + 1).alias("part"), _turn_summary().alias("before")
    )
    enriched = (
        lookup_join(numbered, part_ranges.where("first < last"), dedup_key, "left")
        .withColumn("seen", coalesce(col("first") < col("part"), lit(False)))
        .withColumn("n_parts", expr(f"(count - 1) div {part_rows} + 1"))
        .join(boundary_turns, _PART_KEY, "left")
    )
    parts = materialize(_detect_faults(enriched, [*_PART_KEY, "n_parts"]))
    transitions_udf = _make_row_udf(
        partial(turn_edits.crossings_of_rows, costs=costs), _TRANSITIONS_SCHEMA
    )
    transitions = transitions_udf("faults", col("part") + 1 == col("n_parts")).alias(
        "moves"
    )
    part_transitions = repartition_for_expansion(parts, _PART_KEY).select(
        *_PART_KEY, transitions
    )
    return parts.join(
        _find_boundary_states(part_transitions, -(-max_rows // part_rows), part_rows),
        _PART_KEY,
    )


def _turn_summary() -> Column:
    return struct("turn", substring("role", 1, 1).alias("initial"))


def _detect_faults(rows: DataFrame, part_key: list[str]) -> DataFrame:
    """Group by ``part_key`` and collect the sorted ``rows``, their ``faults`` and the error counts.

    In the input, ``seen`` is true if an earlier part contains the same role and text, and ``before``
    is the ``_turn_summary`` of the previous part's last row.
    """
    is_duplicate = (
        row_number().over(Window.partitionBy(*part_key, "role", "text").orderBy("turn"))
        > 1
    )
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(~last_char.isin(_SENTENCE_ENDS), TRUNCATED)
    )
    turn_window = Window.partitionBy(*part_key).orderBy(*_SORT_COLUMNS, "seen")
    previous = col("before")
    initial = _turn_summary()["initial"]
    is_legal = concat(previous["initial"], initial).isin(_VALID_ROLE_PAIRS)
    skipped_turns = greatest(try_subtract("turn", previous["turn"]) - 1, lit(0))
    row = struct(
        *_SORT_COLUMNS, "seen", struct(initial.alias("initial"), "fault").alias("state")
    )
    return (
        rows.repartition(*part_key)
        .withColumn("seen", col("seen") | is_duplicate)
        .withColumn(
            "before", coalesce(lag(_turn_summary()).over(turn_window), previous)
        )
        .withColumn("fault", fault)
        .groupBy(*part_key)
        .agg(
            try_sum(skipped_turns).alias("gaps"),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
            count_if(~is_legal).alias("illegal"),
            sort_array(collect_list(row)).alias("rows"),
        )
        .withColumn("faults", col("rows.state"))
    )


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"start": lit(START), "goal": lit(DONE)})


def _find_boundary_states(
    part_transitions: DataFrame, max_parts: int, group_size: int
) -> DataFrame:
    """Find each part's ``start`` and ``goal`` states from its state transitions (``moves``).

    Parts are searched in groups. If a conversation has several, recurse with the groups as parts.
    """
    sorted_transitions = sort_array(collect_list(struct("part", "moves")))[
        "moves"
    ].alias("parts")
    group_id = expr(f"part div {group_size}")
    groups = materialize(
        part_transitions.groupBy("conversation", group_id)
        .agg(sorted_transitions)
        .toDF(*_PART_KEY, "parts")
    )
    if max_parts <= group_size:
        groups = _with_default_boundary_states(groups)
    else:
        transitions = _make_row_udf(turn_edits.crossings_of_parts, _TRANSITIONS_SCHEMA)(
            "parts"
        ).alias("moves")
        group_states = _find_boundary_states(
            groups.select(*_PART_KEY, transitions),
            -(-max_parts // group_size),
            group_size,
        )
        groups = groups.join(group_states, _PART_KEY)
    boundary_states = _make_row_udf(
        turn_edits.borders_of_parts, _BOUNDARY_STATES_SCHEMA
    )("parts", "start", "goal")
    return groups.select(*_PART_KEY, posexplode(boundary_states)).select(
        "conversation", (col("part") * group_size + col("pos")).alias("part"), "col.*"
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def build_turn(plan_entry: Column) -> Column:
        row = get("rows", plan_entry["place"])
        return struct(
            row["turn"].alias("turn"),
            coalesce(plan_entry["role"], row["role"]).alias("role"),
            coalesce(row["text"], lit("")).alias("text"),
        )

    repair_udf = _make_row_udf(partial(turn_edits.repair, costs=costs), _REPAIR_SCHEMA)
    return parts.withColumn("repair", repair_udf("faults", "start", "goal")).select(
        "conversation.conv_id",
        "part",
        "n_parts",
        *METRIC_COLUMNS[:-1],
        "repair.cost",
        "repair.audit",
        transform("repair.plan", build_turn).alias("turns"),
    )


def _make_row_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on the values of each row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(column.to_pylist() for column in columns)), arrow_type
        )

    return arrow_udf(apply, result_type)
