"""Suggest the teaching unit of an item from the words in its name and keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    md5,
    struct,
    substring,
)

from gradeloom.functions.cells import words
from gradeloom.models.fitting import role, filter_training_rows
from gradeloom.operators.skew import get_latest_records, lookup_join
from gradeloom.workspace import materialise

# Hold out items whose id hash starts with one of these hex digits.
_TEST_SPLIT_DIGITS = ("0", "1", "2")
# Minimum fraction of the items containing a word that must be in a unit to associate the two.
_MIN_ASSOCIATION = 0.05


def suggest_item_units(items: DataFrame) -> DataFrame:
    """Return one row per item, with its ``unit`` (if labelled) and a ``predicted_unit``.

    Items are deduplicated to their latest labelled record, or their latest record if none is
    labelled. Each word votes for its associated units, weighted by association strength. Items
    with no votes fall back to the most common unit.
    """
    latest_items = get_latest_records(
        items.select("item_id", "exam_id", "unit", "item_name", "keywords"),
        ["item_id"],
        struct(col("unit").isNotNull(), "exam_id"),
    )
    item_bank = materialise(
        latest_items.select(
            "item_id",
            role(
                col("unit"), substring(md5("item_id"), 1, 1).isin(*_TEST_SPLIT_DIGITS)
            ),
            "unit",
            array_distinct(words(concat_ws(" ", "item_name", "keywords"))).alias(
                "words"
            ),
        )
    )
    item_words = item_bank.withColumn("word", explode("words"))
    predictions = (
        lookup_join(
            item_words.select("item_id", "word"),
            _fit_word_associations(filter_training_rows(item_words)),
            ["word"],
        )
        .groupBy("item_id", "unit")
        .agg(F.sum("strength").alias("votes"))
        .groupBy("item_id")
        .agg(F.min(struct(-col("votes"), "unit"))["unit"].alias("elected"))
    )
    unit_counts = filter_training_rows(item_bank).groupBy("unit").count()
    default_unit = unit_counts.agg(
        F.min(struct(-col("count"), "unit"))["unit"]
    ).first()[0]
    return item_bank.join(predictions, "item_id", "left").select(
        "item_id",
        "role",
        "unit",
        coalesce("elected", lit(default_unit)).alias("predicted_unit"),
    )


def _fit_word_associations(item_words: DataFrame) -> DataFrame:
    """Compute word-unit association strengths, dropping words spread too thinly across units."""
    counts = item_words.groupBy("word", "unit").count()
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    strength = (col("count") / (col("total") + 1)).cast("decimal(7,6)")
    return (
        lookup_join(counts, totals, ["word"])
        .filter(col("count") >= _MIN_ASSOCIATION * col("total"))
        .select("word", "unit", strength.alias("strength"))
    )
