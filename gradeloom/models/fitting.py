"""Shared helpers for the predictive models: train/test splitting and scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from gradeloom.functions.arithmetic import coalesce_zero

# One in this many labelled rows is held out for testing.
TEST_SPLIT_MODULUS = 5


def role(label: Column, held_out: Column) -> Column:
    """Assign each row a split: ``open`` if unlabelled, ``test`` if held out, otherwise ``train``."""
    return (
        when(label.isNull(), "open")
        .when(held_out, "test")
        .otherwise("train")
        .alias("role")
    )


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("role") == "train")


def compute_mean_share(df: DataFrame) -> tuple[float, bool]:
    """Return the mean training ``share`` and whether the shares have any variance to learn from.

    Laplace smoothing ensures that the mean is always defined and is never exactly 0 or 1.
    """
    mean = (coalesce_zero(F.sum("share")) + 1) / (count("*") + 2)
    mean, has_variance = (
        filter_training_rows(df).agg(mean, F.min("share") < F.max("share")).first()
    )
    return mean, bool(has_variance)


def linear_score(model, features: Sequence[str]) -> Column:
    """Express a fitted linear model as a column expression over its feature columns.

    Unlike ``transform``, this needs no feature vectors and does not send the model to executors.
    """
    terms = [
        float(weight) * col(name) for name, weight in zip(features, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))
