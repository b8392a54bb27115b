"""Predict the risk of failing an exam using only data available before the attempt."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit

from gradeloom.export_format import FAIL_OUTCOME, PASS_OUTCOME
from gradeloom.functions.arithmetic import coalesce_zero, share
from gradeloom.functions.dates import utc_date
from gradeloom.model import ATTEMPT_KEY
from gradeloom.models.fitting import linear_score, role, filter_training_rows
from gradeloom.operators.skew import lookup_join
from gradeloom.workspace import materialise

_HISTORY_KEYS = ("candidate_id", "test_name", "subject", "centre")
_OUTCOME_COLUMNS = ("label", "share")
_FEATURES = [f"{key}_{result}" for key in _HISTORY_KEYS for result in _OUTCOME_COLUMNS]
# Smoothing pseudo-count: the number of neutral attempts added to each history.
_HISTORY_PRIOR = 1
_RIDGE_PENALTY = 1e-3


def predict_fail_risk(
    attempts: DataFrame, test_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Return one row per passed or failed attempt, with its predicted ``risk`` of failing.

    The model is a logistic regression on the prior results for the candidate, test, subject and
    centre. It is trained on attempts submitted before ``test_from``.
    """
    failed = col("outcome") == FAIL_OUTCOME
    day = utc_date(col("submitted_at"))
    output_cols = [*ATTEMPT_KEY, "candidate_id", "role", "failed"]
    labelled_df = materialise(
        attempts.filter(col("outcome").isin(PASS_OUTCOME, FAIL_OUTCOME))
        .select(
            *ATTEMPT_KEY,
            *_HISTORY_KEYS,
            role(failed, day >= test_from),
            failed.alias("failed"),
            failed.cast("double").alias("label"),
            share(col("points"), col("max_points")).alias("share"),
            day.alias("day"),
        )
        .distinct()
    )
    n_train, n_failed = (
        filter_training_rows(labelled_df).agg(count("*"), count_if("failed")).first()
    )
    if n_failed in (0, n_train):
        return labelled_df.select(
            *output_cols, lit((n_failed + 1) / (n_train + 2)).alias("risk")
        )

    features_df = labelled_df
    for key in _HISTORY_KEYS:
        features_df = lookup_join(
            features_df,
            _aggregate_prior_results(labelled_df, key),
            [key, "day"],
            "left",
        )
    features_df = materialise(
        features_df.select(*output_cols, "label", *_FEATURES).fillna(0.0, _FEATURES)
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=30, tol=1e-3)
    model = regression.fit(assembler.transform(filter_training_rows(features_df)))
    risk = 1 / (1 + exp(-linear_score(model, _FEATURES)))
    return features_df.select(*output_cols, risk.alias("risk"))


def _aggregate_prior_results(attempts: DataFrame, key: str) -> DataFrame:
    """Compute the smoothed fail rate and mean share of earlier days, minus 0.5, per ``key`` and day.

    Results are pre-aggregated by day, so window partitions stay small even for hot keys.
    """
    prior_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    feature_cols = [
        coalesce_zero(
            F.sum(F.sum(col(outcome_col) - 0.5)).over(prior_days)
            / (F.sum(count(outcome_col)).over(prior_days) + _HISTORY_PRIOR)
        ).alias(f"{key}_{outcome_col}")
        for outcome_col in _OUTCOME_COLUMNS
    ]
    return attempts.groupBy(key, "day").agg(*feature_cols)
