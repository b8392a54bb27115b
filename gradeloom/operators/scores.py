"""Percentage scores per item, label and candidate.

A percentage is always total points divided by total maximum points over marked responses, never a
mean of percentages. Responses with no matching item are excluded; repeated and invalid attempts
are included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    bool_or,
    col,
    expr,
    lit,
    shiftright,
    struct,
)

from gradeloom.functions.arithmetic import (
    coalesce_zero,
    percentage,
    round_float_noise,
    to_ticks,
)
from gradeloom.model import CANDIDATE_KEY, EXAM_KEY, ITEM_KEY
from gradeloom.operators.lots import SHEET, in_lots, with_questions
from gradeloom.operators.normalise import filter_marked_responses
from gradeloom.operators.ranking import with_position
from gradeloom.operators.skew import lookup_join, row_number_within
from gradeloom.session import get_max_group_rows

SHEET_ORDER = ["item_pos", "item_id", "row_no"]


def join_item_responses(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner join responses to their items."""
    return lookup_join(responses, items, ITEM_KEY)


def join_marked_responses(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner join marked responses to their items."""
    return join_item_responses(items, filter_marked_responses(responses))


def answer_sheets(
    items: DataFrame, responses: DataFrame, candidate_id: str | None = None
) -> DataFrame:
    """Return marked responses with their answer sheet ``position``, optionally for one candidate.

    A sheet that is too large for one task is split by item and ``row_no`` range. Each range is
    numbered separately and offset by the cumulative row count of the preceding ranges.
    """
    if candidate_id is not None:
        responses = responses.filter(col("candidate_id") == candidate_id)
    batched, batches = in_lots(filter_marked_responses(responses))
    answers = batched.select(*SHEET, "item_id", "row_no", "response", "points")
    questions = items.select(
        *ITEM_KEY, "item_pos", "item_name", "answer_key", "max_points"
    )
    sheets = (
        with_questions(answers, batches, questions)
        .filter(col("question").isNotNull())
        .select("*", "question.*")
        .select(
            *SHEET,
            *SHEET_ORDER,
            "item_name",
            "response",
            "answer_key",
            "points",
            "max_points",
        )
    )
    row_bucket = expr(f"row_no div {get_max_group_rows(responses.sparkSession)}")
    ranges = struct("item_pos", "item_id", row_bucket)
    return with_position(
        sheets, SHEET, SHEET_ORDER, sized_by=batched, ranges=ranges
    ).drop("lot")


def compute_response_totals(responses: DataFrame) -> DataFrame:
    """Count marked responses (``n``) and sum their points in ticks (``earned``) per exam and item."""
    aggregates = [F.count("*").alias("n"), F.sum(_earned_ticks()).alias("earned")]
    return filter_marked_responses(responses).groupBy(*ITEM_KEY).agg(*aggregates)


def with_item_pct(items: DataFrame, totals: DataFrame) -> DataFrame:
    """Join ``compute_response_totals`` output to items, adding ``possible`` ticks and ``pct``."""
    possible = _possible_ticks() * col("n")
    return items.join(totals, ITEM_KEY).withColumns(
        {"possible": possible, "pct": percentage(col("earned"), possible)}
    )


def compute_item_totals(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each answered item with ``n``, ``earned``, ``possible`` and ``pct``.

    Responses are aggregated before the join, so each task shuffles only one row per item. All
    exam-level scores are derived from this table.
    """
    return with_item_pct(items, compute_response_totals(responses))


def pooled_item_aggregates() -> list[Column]:
    """Return the ``n_items`` and ``pct`` aggregates for grouped ``compute_item_totals`` output."""
    return [F.count("*").alias("n_items"), _pooled_pct()]


def compute_candidate_label_totals(
    items: DataFrame, responses: DataFrame, label: str
) -> DataFrame:
    """Compute ``n_items`` and ``pct`` per exam, candidate and value of the ``label`` column.

    Distinct items are counted with a bitmap that has one bit per item in the exam. This allows
    partial aggregation, whereas ``count_distinct`` would shuffle one row per response.
    """
    indexed_items = items.withColumn("slot", row_number_within(EXAM_KEY, ["item_id"]))
    item_bitmap = bit_or(expr("shiftleft(1L, int(slot & 63))")).alias("bits")
    return (
        join_marked_responses(indexed_items, responses)
        .groupBy(*CANDIDATE_KEY, label, shiftright("slot", 6))
        .agg(item_bitmap, *_tick_aggregates())
        .repartition(*CANDIDATE_KEY)
        .groupBy(*CANDIDATE_KEY, label)
        .agg(F.sum(bit_count("bits")).alias("n_items"), _pooled_pct())
    )


def filter_labelled_items(items: DataFrame, label: str) -> DataFrame:
    """Return the items whose ``label`` column is not null."""
    return items.filter(col(label).isNotNull())


def item_scores(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Rank each exam's answered items from easiest to hardest."""
    totals = compute_item_totals(items, responses).select(
        *ITEM_KEY, "item_name", "max_points", "pct"
    )
    return _rank_by_pct(totals, EXAM_KEY, "item_id")


def compute_label_scores(
    items: DataFrame, responses: DataFrame, label: str
) -> DataFrame:
    """Rank each exam's item types, units or goals by ``pct``. Null labels form their own group."""
    totals = (
        compute_item_totals(items, responses)
        .groupBy(*EXAM_KEY, label)
        .agg(*pooled_item_aggregates())
    )
    return _rank_by_pct(totals, EXAM_KEY, label)


def compute_candidate_label_scores(
    items: DataFrame, responses: DataFrame, label: str, candidate_id: str | None = None
) -> DataFrame:
    """Rank labels by ``pct`` per exam and candidate, optionally for one candidate."""
    if candidate_id is not None:
        responses = responses.filter(col("candidate_id") == candidate_id)
    return _rank_by_pct(
        compute_candidate_label_totals(items, responses, label), CANDIDATE_KEY, label
    )


def find_weakest_goals(
    items: DataFrame, responses: DataFrame, count: int = 3
) -> DataFrame:
    """Return each candidate's ``count`` learning goals with the lowest ``pct`` across all exams."""
    goals = (
        join_marked_responses(filter_labelled_items(items, "learning_goal"), responses)
        .groupBy(*CANDIDATE_KEY, "learning_goal")
        .agg(F.count("*").alias("n"), *_tick_aggregates())
        .groupBy("candidate_id", "learning_goal")
        .agg(
            F.count("*").alias("n_exams"),
            F.sum("n").alias("n_responses"),
            _pooled_pct(),
        )
        .filter(col("pct").isNotNull())
    )
    position = row_number_within(
        ["candidate_id"], [round_float_noise(col("pct")), "learning_goal"]
    )
    return goals.withColumn("position", position).filter(col("position") <= count)


def get_distinct_units(items: DataFrame) -> DataFrame:
    """Return each exam's teaching units with their item counts, including unanswered items."""
    return (
        filter_labelled_items(items, "unit")
        .groupBy(*EXAM_KEY, "unit")
        .agg(F.count("*").alias("n_items"))
    )


def with_section_availability(
    exams: DataFrame, items: DataFrame, totals: DataFrame
) -> DataFrame:
    """Add ``has_units`` (any item has a unit) and ``has_goals`` (any answered item has a goal)."""
    labelled = filter_labelled_items(items, "unit").select(
        *EXAM_KEY, lit(True).alias("is_unit")
    )
    labelled = labelled.union(
        filter_labelled_items(totals, "learning_goal").select(*EXAM_KEY, lit(False))
    )
    flags = labelled.groupBy(*EXAM_KEY).agg(
        bool_or("is_unit").alias("has_units"),
        bool_or(~col("is_unit")).alias("has_goals"),
    )
    return exams.join(flags, EXAM_KEY, "left").fillna(False, ["has_units", "has_goals"])


def _earned_ticks() -> Column:
    return coalesce_zero(to_ticks(col("points")))


def _possible_ticks() -> Column:
    return to_ticks(col("max_points"))


def _tick_aggregates() -> list[Column]:
    return [
        F.sum(_earned_ticks()).alias("earned"),
        F.sum(_possible_ticks()).alias("possible"),
    ]


def _pooled_pct() -> Column:
    return percentage(F.sum("earned"), F.sum("possible")).alias("pct")


def _rank_by_pct(
    df: DataFrame, partition_by: Sequence[str], tiebreaker: str
) -> DataFrame:
    order_by = [
        round_float_noise(col("pct")).desc_nulls_last(),
        asc_nulls_last(tiebreaker),
    ]
    return df.withColumn("position", row_number_within(partition_by, order_by))
