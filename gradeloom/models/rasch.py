"""Rasch model calibration of candidate abilities and item difficulties on a common scale.

A candidate of ability ``t`` is expected to earn the fraction ``1 / (1 + exp(b - t))`` of an item of
difficulty ``b``. The fit minimises the cross-entropy plus an L2 penalty (half the sum of all squared
parameters), which keeps the estimates for perfect and zero scores finite.

Responses are read once and aggregated to one row per attempt. Those rows are partitioned once, into
blocks of attempts from one exam, and never shuffled again. Each update joins a block to its
abilities and its exam's difficulties. Parameters stay in DataFrames throughout, and each sweep
deletes the previous sweep's tables. They use sort-merge joins, since a broadcast would collect them
on the driver every sweep.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    dense_rank,
    exp,
    expr,
    lit,
    log,
    sort_array,
    struct,
)

from gradeloom.functions.arithmetic import clamp, coalesce_zero, share
from gradeloom.model import ATTEMPT_KEY, EXAM_KEY, ITEM_KEY
from gradeloom.operators.scores import join_marked_responses
from gradeloom.operators.skew import repartition_by_size, lookup_join, row_number_within
from gradeloom.workspace import cached, materialise, delete_materialised

# Sign of each kind of parameter in the log-odds.
_SIGNS = {"candidate": 1, "item": -1}
# Over-relaxation only helps near the minimum, so the first sweeps skip it.
_UNRELAXED_SWEEPS = 2
_MAX_RELAXATION = 1.9
_BLOCK_KEY = [*EXAM_KEY, "lot"]
_ATTEMPTS_PER_BLOCK = 1024


def calibrate(
    items: DataFrame,
    responses: DataFrame,
    tolerance: float = 0.005,
    max_sweeps: int = 200,
) -> DataFrame:
    """Estimate ``strength``, ``exp(t)`` or ``exp(b)``, for each candidate and item with a response.

    Difficulties and abilities are updated alternately with over-relaxed Newton steps. The slowest
    direction to converge, a shift of all parameters, is solved in closed form: at the minimum their
    mean is zero.

    Args:
        items: the items to calibrate. Those without a positive maximum are excluded.
        responses: their responses. Only marked responses are used, after deduplication.
        tolerance: convergence threshold for the estimated error, on the log scale.
        max_sweeps: maximum number of sweeps before raising an error.
    """
    slot = row_number_within(EXAM_KEY, ["item_id"]).cast("int").alias("slot")
    item_index = materialise(
        items.filter(col("max_points") > 0).select(*ITEM_KEY, "max_points", slot)
    )
    vectors = materialise(_assign_blocks(_build_score_vectors(item_index, responses)))
    candidate_index = vectors.select(*_BLOCK_KEY, "seat", "candidate_id")
    with cached(
        repartition_by_size(vectors, _BLOCK_KEY).sortWithinPartitions(*_BLOCK_KEY)
    ) as partitioned:
        return _fit(item_index, candidate_index, partitioned, tolerance, max_sweeps)


def _fit(
    item_index: DataFrame,
    candidate_index: DataFrame,
    vectors: DataFrame,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    block_params = _collect_block_abilities(
        candidate_index.withColumn("candidate", lit(0.0))
    )
    exam_params = _collect_exam_difficulties(item_index.withColumn("item", lit(0.0)))
    step = _odds_ratio_update()
    relaxation = 1.0
    centre = 0.0
    stale_tables = []
    for sweep in range(1, max_sweeps + 1):
        difficulties = _update_parameters(
            vectors, block_params, exam_params, "item", step, centre
        )
        exam_params = materialise(
            _collect_exam_difficulties(_join_difficulties(item_index, difficulties))
        )
        abilities = _update_parameters(
            vectors, block_params, exam_params, "candidate", step, centre
        )
        delete_materialised(*stale_tables)

        estimates = abilities.union(difficulties)
        summary = estimates.selectExpr(
            "avg(value)", "avg(curvature)", "max(abs(newton))"
        )
        centre, mean_curvature, max_step = summary.first()
        # Scale the step up, since it greatly understates an error shared by a whole cohort.
        if (
            centre is None
            or max_step * mean_curvature * (2 - relaxation) / 4 <= tolerance
        ):
            strength = exp(col("value") - lit(centre)).alias("strength")
            return estimates.select("kind", "id", "n_responses", strength)
        block_params = materialise(
            _collect_block_abilities(_join_abilities(candidate_index, abilities))
        )
        stale_tables = [difficulties, exam_params, abilities, block_params]
        if sweep >= _UNRELAXED_SWEEPS:
            relaxation = min(
                2 / (1 + math.sqrt(1 - (1 - 1 / mean_curvature) ** 2)), _MAX_RELAXATION
            )
        step = clamp(relaxation * col("newton"), -1.0, 1.0)
    raise RuntimeError(f"the calibration did not settle in {max_sweeps} sweeps")


def _build_score_vectors(item_index: DataFrame, responses: DataFrame) -> DataFrame:
    """Collect each attempt's distinct ``scores``; ``slot`` is the item's index within the exam."""
    score_fraction = share(coalesce_zero("points"), col("max_points")).alias("share")
    vectors = (
        join_marked_responses(item_index, responses)
        .withColumn("score", struct("slot", score_fraction))
        .groupBy(*ATTEMPT_KEY, "candidate_id")
        .agg(collect_set("score").alias("scores"))
    )
    return vectors


def _assign_blocks(vectors: DataFrame) -> DataFrame:
    """Add the block number (``lot``) and the candidate's index within that block (``seat``)."""
    blocked = vectors.withColumn(
        "lot", expr(f"row_no div {_ATTEMPTS_PER_BLOCK}")
    ).fillna(0, ["lot"])
    rank = dense_rank().over(Window.partitionBy(*_BLOCK_KEY).orderBy("candidate_id"))
    return repartition_by_size(blocked, _BLOCK_KEY).select(
        *_BLOCK_KEY, rank.alias("seat"), "candidate_id", "scores"
    )


def _join_abilities(candidate_index: DataFrame, abilities: DataFrame) -> DataFrame:
    values = abilities.select("id", "value").toDF("candidate_id", "candidate")
    return lookup_join(candidate_index, values.hint("merge"), ["candidate_id"], "left")


def _join_difficulties(item_index: DataFrame, difficulties: DataFrame) -> DataFrame:
    values = difficulties.select("id", "value").toDF("item_id", "item")
    return lookup_join(item_index, values.hint("merge"), ["item_id"], "left")


def _collect_block_abilities(candidate_index: DataFrame) -> DataFrame:
    """Collect each block's ``abilities`` into an array ordered by ``seat``."""
    sorted_entries = sort_array(collect_set(struct("seat", "candidate")))
    return candidate_index.groupBy(*_BLOCK_KEY).agg(
        sorted_entries["candidate"].alias("abilities")
    )


def _collect_exam_difficulties(item_index: DataFrame) -> DataFrame:
    """Collect each exam's ``item_ids`` and ``difficulties`` into arrays ordered by ``slot``."""
    sorted_entries = sort_array(collect_list(struct("slot", "item_id", "item")))
    return item_index.groupBy(*EXAM_KEY).agg(
        sorted_entries["item_id"].alias("item_ids"),
        sorted_entries["item"].alias("difficulties"),
    )


def _update_parameters(
    vectors: DataFrame,
    block_params: DataFrame,
    exam_params: DataFrame,
    kind: str,
    step: Column,
    centre: float,
) -> DataFrame:
    """Add ``step`` to every parameter of one kind. ``centre`` is the origin of the scale."""
    parameters = lookup_join(block_params, exam_params.hint("merge"), EXAM_KEY, "left")
    responses = (
        vectors.join(parameters.hint("merge"), _BLOCK_KEY, "left")
        .selectExpr("*", "abilities[seat - 1] AS candidate")
        .selectExpr("*", "inline(scores)")
        .selectExpr(
            "*", "item_ids[slot - 1] AS item_id", "difficulties[slot - 1] AS item"
        )
        .selectExpr("*", "1 / (1 + exp(item - candidate)) AS p")
    )
    totals = responses.groupBy(expr(f"{kind}_id AS id"), expr(f"{kind} AS value")).agg(
        expr("count(*) AS n_responses"),
        expr("sum(share) AS observed"),
        expr("sum(p) AS expected"),
        expr("1 + sum(p * (1 - p)) AS curvature"),
        lit(_SIGNS[kind]).alias("sign"),
    )
    newton_step = (expr("sign * (observed - expected) - value") + centre) / col(
        "curvature"
    )
    return materialise(
        totals.withColumn("newton", newton_step)
        .withColumns({"kind": lit(kind), "value": col("value") + step})
        .select("kind", "id", "n_responses", "value", "curvature", "newton")
    )


def _odds_ratio_update() -> Column:
    """Return the unclamped first step, which matches smoothed expected odds to observed odds."""

    def log_odds(total_col: str) -> Column:
        return log((col(total_col) + 2) / (col("n_responses") - col(total_col) + 2))

    return col("sign") * (log_odds("observed") - log_odds("expected"))
