"""Predict points for unmarked responses from other results for the same candidate and item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, when

from gradeloom.functions.arithmetic import coalesce_zero, share
from gradeloom.model import ATTEMPT_KEY, RESPONSE_KEY
from gradeloom.models.fitting import (
    TEST_SPLIT_MODULUS,
    compute_mean_share,
    role,
    filter_training_rows,
)
from gradeloom.operators.scores import join_item_responses
from gradeloom.operators.skew import repartition_by_size, lookup_join
from gradeloom.workspace import materialise

# Smoothing pseudo-count: the number of responses at the global mean added to each item.
_ITEM_PRIOR = 4
# Precision of the normal prior on the candidate effect (``advantage``), in log-odds.
_CANDIDATE_PRIOR = 1.5


def predict_unmarked_points(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per presented response, with its ``share`` (if marked) and ``predicted`` share.

    The prediction is the item's smoothed mean share, shifted in log-odds by a candidate effect
    estimated from the candidate's residuals against the item means. Fitting takes two aggregations.
    """
    label = when(col("marked"), share(coalesce_zero("points"), col("max_points")))
    held_out = (
        col("row_no") % TEST_SPLIT_MODULUS + col("item_pos")
    ) % TEST_SPLIT_MODULUS == 0
    presented_with_duplicates = (
        join_item_responses(items.filter(col("max_points") > 0), responses)
        .filter(col("presented_order").isNotNull())
        .select(
            *RESPONSE_KEY, "candidate_id", role(label, held_out), label.alias("share")
        )
    )
    presented = materialise(
        repartition_by_size(presented_with_duplicates, ATTEMPT_KEY).distinct()
    )
    global_mean, _ = compute_mean_share(presented)
    smoothed_mean = (F.sum("share") + _ITEM_PRIOR * global_mean) / (
        count("*") + _ITEM_PRIOR
    )
    item_means = materialise(
        filter_training_rows(presented)
        .groupBy("item_id")
        .agg(smoothed_mean.alias("mean"))
    )
    presented = lookup_join(presented, item_means, ["item_id"], "left").fillna(
        global_mean, ["mean"]
    )

    item_mean = col("mean")
    effect = F.sum(col("share") - item_mean) / (
        F.sum(item_mean * (1 - item_mean)) + _CANDIDATE_PRIOR
    )
    candidate_effects = (
        filter_training_rows(presented)
        .groupBy("candidate_id")
        .agg(effect.alias("advantage"))
    )
    predicted = item_mean / (
        item_mean + (1 - item_mean) * exp(-coalesce_zero("advantage"))
    )
    return lookup_join(
        presented, materialise(candidate_effects), ["candidate_id"], "left"
    ).select(*RESPONSE_KEY, "role", "share", predicted.alias("predicted"))
