"""Cluster candidates by their scores on choice and open items and by their skip rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from gradeloom.functions.arithmetic import coalesce_zero, share
from gradeloom.functions.choices import is_choice_item
from gradeloom.model import ATTEMPT_KEY, RESPONSE_KEY
from gradeloom.operators.scores import join_marked_responses
from gradeloom.operators.skew import deduplicate_by_size
from gradeloom.workspace import materialise

_FEATURES = ["choice_share", "open_share", "skip_share"]


def compute_response_features(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute mean shares and skip rate per candidate with marks on both choice and open items."""
    flagged_responses = responses.withColumn(
        "skipped", col("response").isNull().cast("int")
    )
    marked_responses = join_marked_responses(
        items.filter(col("max_points") > 0), flagged_responses
    ).select(
        *RESPONSE_KEY,
        "candidate_id",
        is_choice_item(col("item_type")).alias("is_choice"),
        share(coalesce_zero("points"), col("max_points")).alias("share"),
        "skipped",
    )
    return (
        deduplicate_by_size(marked_responses, ATTEMPT_KEY)
        .groupBy("candidate_id")
        .agg(
            avg(when(col("is_choice"), col("share"))).alias("choice_share"),
            avg(when(~col("is_choice"), col("share"))).alias("open_share"),
            avg("skipped").alias("skip_share"),
        )
        .dropna(subset=_FEATURES)
    )


def candidate_profiles(
    items: DataFrame, responses: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return ``compute_response_features`` output with each candidate's k-means ``cluster``."""
    features_df = materialise(compute_response_features(items, responses))
    if features_df.isEmpty():
        return features_df.withColumn("cluster", lit(0))
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        features_df
    )
    k_means = KMeans(
        k=n_clusters, seed=seed, predictionCol="cluster", maxIter=50, tol=2e-3
    )
    return k_means.fit(assembled_df).transform(assembled_df).drop("features")
