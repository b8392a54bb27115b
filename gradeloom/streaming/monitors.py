"""Streaming metrics for exams that are still being taken and marked.

Each monitor is bound to a folder. ``start`` takes typed streams from any source and returns the
running query; see ``runner.start`` for its ``interval``. ``read`` returns the stored table at any
time, even from another session, which may also ``compact`` the monitor's ``tables``.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    col,
    collect_set,
    exists,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gradeloom.functions.arithmetic import coalesce_zero, percentage
from gradeloom.functions.dates import utc_date
from gradeloom.model import ATTEMPT_KEY, CANDIDATE_KEY, EXAM_KEY, ITEM_KEY, RESPONSE_KEY
from gradeloom.operators import choices, grading, scores
from gradeloom.operators.normalise import filter_marked_responses
from gradeloom.sources.batches import create_counter_table, create_upsert_table
from gradeloom.sources.warehouse import Warehouse, parse_raw_columns
from gradeloom.streaming import runner


class ItemScores:
    """Tracks the percentage of points scored per item. Running sums are kept in streaming state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        schema = "exam_id bigint, item_id string, n_marked bigint, pct double"
        self._table = create_upsert_table(
            spark, f"{folder}/scores", schema, ITEM_KEY, "n_marked"
        )
        self.tables = [self._table]

    def start(
        self, responses: DataFrame, items: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on the ``responses`` stream, joined to the static ``items``."""
        totals = scores.with_item_pct(items, scores.compute_response_totals(responses))
        updates = totals.withColumnRenamed("n", "n_marked")
        write_batch = partial(runner.apply_state_changes, self._table)
        return runner.start(updates, self._folder, write_batch, interval)

    def follow(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with the warehouse tables as its source."""
        responses = parse_raw_columns(
            warehouse.stream("responses", *ITEM_KEY, "points", "marked")
        )
        return self.start(responses, warehouse.items, interval)

    def read(self) -> DataFrame:
        """Return ``n_marked`` and ``pct`` per exam and answered item."""
        return self._table.read()


class ChoiceCounts:
    """Counts how often each choice was selected. Counts are additive, so the query is stateless."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        schema = (
            "exam_id bigint, item_id string, choice string, is_key boolean, n bigint"
        )
        self._table = create_counter_table(
            spark, f"{folder}/counts", schema, [*choices.CHOICE, "is_key"]
        )
        self.tables = [self._table]

    def start(
        self, responses: DataFrame, items: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on the ``responses`` stream, joined to the static ``items``."""

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            counts = choices.with_keys(items, choices.choice_counts(items, batch_df))
            self._table.apply(str(batch_no), counts)

        return runner.start(responses, self._folder, write_batch, interval)

    def follow(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with the warehouse tables as its source."""
        return self.start(
            parse_raw_columns(warehouse.stream("responses", *ITEM_KEY, "response")),
            warehouse.items,
            interval,
        )

    def read(self) -> DataFrame:
        """Return ``n`` and ``is_key`` per exam, choice item and selected choice."""
        return self._table.read().select(*choices.CHOICE, "n", "is_key")


class PassRates:
    """Tracks each exam's pass rate as attempts and marks arrive separately and in any order.

    The two streams are unioned and aggregated into one state row per candidate, holding their
    attempts and when the first mark arrived. Each batch emits the delta in every candidate's status,
    and the deltas are summed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        schema = "exam_id bigint, n_graded bigint, n_candidates bigint, n_passed bigint"
        self._totals = create_counter_table(spark, f"{folder}/totals", schema, EXAM_KEY)
        self.tables = [self._totals]

    def start(
        self,
        attempts: DataFrame,
        responses: DataFrame,
        exams: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on both streams, using the cut scores in the static ``exams``."""
        batch_ts = runner.batch_stamp()
        totals = attempts.select(*CANDIDATE_KEY, "row_no", "points", "max_points")
        results = grading.with_grades(
            totals.mapInArrow(_keep_latest_attempts, totals.schema), exams
        )
        attempt = struct("row_no", "passed", batch_ts.alias("stamp")).alias("attempt")
        marks = filter_marked_responses(responses).select(
            *CANDIDATE_KEY, batch_ts.alias("mark")
        )
        candidates = (
            results.select(*CANDIDATE_KEY, attempt)
            .unionByName(marks, allowMissingColumns=True)
            .groupBy(*CANDIDATE_KEY)
            .agg(
                collect_set("attempt").alias("attempts"),
                array(F.min("mark"), F.max("mark")).alias("marks"),
            )
        )

        def build_status_flags(
            ts_predicate: Callable[[Column], Column],
        ) -> list[Column]:
            latest_attempt = array_max(
                F.filter("attempts", lambda x: ts_predicate(x["stamp"]))
            )
            is_graded = latest_attempt.isNotNull() & exists("marks", ts_predicate)
            flags = [
                is_graded,
                is_graded & latest_attempt["passed"].isNotNull(),
                is_graded & latest_attempt["passed"],
            ]
            return [coalesce_zero(flag.cast("long")) for flag in flags]

        after = build_status_flags(lambda ts: ts.isNotNull())
        before = build_status_flags(lambda ts: ts != batch_ts)
        deltas = candidates.select(
            *EXAM_KEY, *(new - old for new, old in zip(after, before))
        )
        deltas = deltas.toDF(*EXAM_KEY, "n_graded", "n_candidates", "n_passed")
        write_batch = partial(runner.apply_state_changes, self._totals, merge=True)
        return runner.start(deltas, self._folder, write_batch, interval)

    def follow(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with the warehouse tables as its source."""
        attempts = parse_raw_columns(
            warehouse.stream(
                "attempts", *CANDIDATE_KEY, "row_no", "points", "max_points"
            )
        )
        responses = parse_raw_columns(
            warehouse.stream("responses", *CANDIDATE_KEY, "marked")
        )
        return self.start(attempts, responses, warehouse.exams, interval)

    def read(self) -> DataFrame:
        """Return ``n_graded``, ``n_candidates``, ``n_passed`` and ``pass_pct`` per exam."""
        pass_pct = percentage(col("n_passed"), col("n_candidates"))
        return (
            self._totals.read().filter("n_graded > 0").withColumn("pass_pct", pass_pct)
        )


class MarkingProgress:
    """Counts marked and pending responses per exam and day.

    Redelivered rows are deduplicated. The state tracks which items of each attempt have been seen,
    using one row per attempt rather than per response, and duplicates are merged before the shuffle.
    Each batch emits counts only for previously unseen responses.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        schema = (
            "exam_id bigint, submitted_on date, n_responses bigint, n_marked bigint, "
            "n_waiting bigint"
        )
        self._totals = create_counter_table(
            spark, f"{folder}/totals", schema, [*EXAM_KEY, "submitted_on"]
        )
        self.tables = [self._totals]

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on the ``responses`` stream."""
        is_marked = col("marked")
        is_answered = col("response").isNotNull()
        statuses = {
            "marked": is_marked,
            "waiting": ~is_marked & is_answered,
            "blank": ~is_marked & ~is_answered,
        }
        batch_ts = runner.batch_stamp()
        item_entry = struct("item_id", "stamp")

        def count_new_items(status: str) -> Column:
            prior_entries = F.filter(status, lambda x: x["stamp"] != batch_ts)
            return size(array_except(col(status)["item_id"], prior_entries["item_id"]))

        attempts = (
            responses.withColumn("stamp", batch_ts)
            .groupBy(*ATTEMPT_KEY, utc_date(col("submitted_at")).alias("submitted_on"))
            .agg(
                *(
                    collect_set(when(statuses[status], item_entry)).alias(status)
                    for status in statuses
                )
            )
            .withColumn("n_responses", sum(map(count_new_items, statuses)))
            .withColumns(
                {
                    "n_marked": count_new_items("marked"),
                    "n_waiting": count_new_items("waiting"),
                }
            )
        )
        write_batch = partial(runner.apply_state_changes, self._totals, merge=True)
        return runner.start(attempts, self._folder, write_batch, interval)

    def follow(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with the warehouse tables as its source."""
        responses = warehouse.stream(
            "responses", *RESPONSE_KEY, "response", "marked", "submitted_at"
        )
        return self.start(parse_raw_columns(responses), interval)

    def read(self) -> DataFrame:
        """Return ``n_responses``, ``n_marked`` and ``n_waiting`` per exam and UTC submission day."""
        return self._totals.read()


def _keep_latest_attempts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep only each candidate's latest attempt within an Arrow batch, to reduce state size."""
    for batch in batches:
        sorted_table = pa.table(batch).sort_by("row_no")
        indexed_table = sorted_table.append_column(
            "place", pa.array(range(len(batch)), pa.int64())
        )
        latest_indices = indexed_table.group_by(
            CANDIDATE_KEY, use_threads=False
        ).aggregate([("place", "max")])
        yield from sorted_table.take(latest_indices["place_max"]).to_batches()
