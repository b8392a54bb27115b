"""Suggest marks for essays from their text alone."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode_outer,
    lit,
    log1p,
    pmod,
    rint,
    size,
    transform,
    try_divide,
    when,
)

from gradeloom.export_format import ESSAY_ITEM_TYPE
from gradeloom.functions.arithmetic import clamp, coalesce_zero, share
from gradeloom.functions.cells import words
from gradeloom.model import RESPONSE_KEY
from gradeloom.models.fitting import (
    TEST_SPLIT_MODULUS,
    linear_score,
    compute_mean_share,
    role,
    filter_training_rows,
)
from gradeloom.operators.scores import join_item_responses
from gradeloom.workspace import materialise

_ESSAY_COLUMNS = [*RESPONSE_KEY, "role", "share"]
_FEATURES = ["wording", "length"]
_WORD_BUCKETS = 1 << 18
# Smoothing pseudo-count: the weight, in whole essays at the mean score, added to each word.
_WORD_PRIOR = 2
_RIDGE_PENALTY = 1e-4


def suggest_essay_marks(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per essay, with its ``share`` of max points (if marked) and ``predicted`` share.

    Each word is target-encoded by how far the essays containing it score above the mean. A linear
    regression then predicts the share from an essay's mean word encoding and log word count.
    """
    essays = materialise(_tokenize_essays(items, responses))
    mean_share, has_variance = compute_mean_share(essays)
    if not has_variance:
        return essays.select(*_ESSAY_COLUMNS, lit(mean_share).alias("predicted"))
    features_df = materialise(_extract_features(essays, mean_share))
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = LinearRegression(
        labelCol="share", solver="normal", regParam=_RIDGE_PENALTY
    )
    model = regression.fit(assembler.transform(filter_training_rows(features_df)))
    predicted = clamp(linear_score(model, _FEATURES), 0.0, 1.0)
    return features_df.select(*_ESSAY_COLUMNS, predicted.alias("predicted"))


def _tokenize_essays(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per essay, with its words hashed into ``buckets``."""
    essay_items = items.filter(
        (col("item_type") == ESSAY_ITEM_TYPE) & (col("max_points") > 0)
    )
    label = when(col("marked"), share(col("points"), col("max_points")))
    buckets = transform(
        words(col("response")), lambda w: pmod(F.hash(w), _WORD_BUCKETS)
    )
    return (
        join_item_responses(essay_items, responses.filter(col("response").isNotNull()))
        .select(
            *RESPONSE_KEY,
            role(label, col("row_no") % TEST_SPLIT_MODULUS == 0),
            label.alias("share"),
            buckets.alias("buckets"),
        )
        .distinct()
    )


def _extract_features(essays: DataFrame, mean_share: float) -> DataFrame:
    """Compute the ``wording`` and ``length`` features for each essay.

    The encoding table has at most one row per bucket, so it is safe to broadcast at any scale.
    Encodings are rounded to whole numbers so that identical texts produce exactly the same sum.
    """
    tokens = essays.select(*_ESSAY_COLUMNS, size("buckets").alias("n_words"), "buckets")
    tokens = tokens.withColumn("bucket", explode_outer("buckets"))
    weight = try_divide(lit(1), "n_words")
    mean_residual = F.sum(weight * (col("share") - mean_share)) / (
        F.sum(weight) + _WORD_PRIOR
    )
    encodings = (
        filter_training_rows(tokens)
        .groupBy("bucket")
        .agg(rint(mean_residual * 1e6).alias("value"))
    )
    return (
        tokens.join(broadcast(encodings), "bucket", "left")
        .groupBy(*_ESSAY_COLUMNS)
        .agg(
            coalesce_zero(avg("value")).alias("wording"),
            log1p(count("bucket")).alias("length"),
        )
    )
