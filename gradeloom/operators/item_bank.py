"""Item statistics across all the exams that use each item."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    xxhash64,
    year,
)

from gradeloom.functions.arithmetic import (
    coalesce_zero,
    percentage,
    approx_quantiles,
    round_float_noise,
)
from gradeloom.functions.dates import utc_date
from gradeloom.model import EXAM_KEY
from gradeloom.operators.components import connected_components
from gradeloom.operators.scores import compute_item_totals
from gradeloom.operators.skew import lookup_join
from gradeloom.workspace import materialise

# 2^13 registers per HyperLogLog sketch give a standard error of about 1%.
_SKETCH_PRECISION = 13


def compute_item_history(
    items: DataFrame,
    responses: DataFrame,
    exams: DataFrame,
    min_responses: int = 20,
    min_shift: float = 20,
) -> DataFrame:
    """Compare each item's ``pct`` per exam with its pooled result in exams held on earlier days.

    ``shifted`` flags a change of at least ``min_shift`` percentage points, with at least
    ``min_responses`` on both sides. Running totals use daily aggregates, which keeps the window
    partition small even for the most used item.
    """
    item_day_key = ["item_id", "held_on"]
    item_totals = lookup_join(
        compute_item_totals(items, responses),
        exams.select(*EXAM_KEY, "held_on"),
        EXAM_KEY,
    )
    prior_window = Window.partitionBy("item_id").orderBy("held_on")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    n, earned, possible = (
        F.sum(F.sum(name)).over(prior_window) for name in ("n", "earned", "possible")
    )
    prior_totals = item_totals.groupBy(*item_day_key).agg(
        coalesce_zero(n).alias("earlier_n"),
        percentage(earned, possible).alias("earlier_pct"),
    )
    has_min_responses = least("n", "earlier_n") >= min_responses
    has_min_shift = (
        round_float_noise(F.abs(col("pct") - col("earlier_pct"))) >= min_shift
    )
    return lookup_join(item_totals, prior_totals, item_day_key).withColumn(
        "shifted", (has_min_responses & has_min_shift).eqNullSafe(True)
    )


def compute_display_time_quantiles(responses: DataFrame) -> DataFrame:
    """Return the timed response count and approximate p50, p90 and p99 display times per item."""
    return (
        responses.filter(col("display_time") > 0)
        .groupBy("item_id")
        .agg(count("*").alias("n"), *approx_quantiles("display_time", (50, 90, 99)))
    )


def compute_item_exposure(responses: DataFrame) -> DataFrame:
    """Count each item's presentations and approximate distinct candidates, per UTC year and ``all``.

    Candidates are counted with one HyperLogLog sketch per item and year; the yearly sketches are
    merged for the overall count. Ids are hashed first because the sketch would skip an empty string.
    """
    candidate_sketch = hll_sketch_agg(xxhash64("candidate_id"), _SKETCH_PRECISION)
    yearly = (
        responses.filter(col("presented_order").isNotNull())
        .groupBy("item_id", year(utc_date(col("submitted_at"))).alias("year"))
        .agg(count("*").alias("n_shown"), candidate_sketch.alias("people"))
    )
    return (
        yearly.withColumn(
            "period", explode(array(col("year").cast("string"), lit("all")))
        )
        .groupBy("item_id", "period")
        .agg(
            F.sum("n_shown").alias("n_shown"),
            hll_sketch_estimate(hll_union_agg("people")).alias("n_candidates"),
        )
    )


def find_linked_exam_groups(items: DataFrame) -> DataFrame:
    """Assign each exam to its connected component in the graph of exams that share items.

    Each exam that uses an item is linked only to that item's lowest exam id (``home``). This gives
    the same components as linking all pairs, with only one edge per exam item.
    """
    min_exam_ids = items.groupBy("item_id").agg(F.min("exam_id").alias("home"))
    edges = materialise(
        lookup_join(items, min_exam_ids, ["item_id"]).groupBy(*EXAM_KEY, "home").count()
    )
    item_counts = edges.filter(col("exam_id") == col("home")).select(*EXAM_KEY, "count")
    members = (
        connected_components(edges.select(*EXAM_KEY, "home"))
        .toDF(*EXAM_KEY, "component")
        .join(item_counts, EXAM_KEY, "left")
    )
    groups = members.groupBy("component").agg(
        F.min("exam_id").alias("group_id"),
        count("*").alias("n_exams"),
        F.sum("count").alias("n_items"),
    )
    return lookup_join(members, groups, ["component"]).drop("component", "count")
