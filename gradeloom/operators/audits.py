"""Data quality checks on loaded exams: mismatched totals and enemy items in the same exam."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, greatest, least, struct

from gradeloom.functions.arithmetic import coalesce_zero
from gradeloom.model import ATTEMPT_KEY, EXAM_KEY, ITEM_KEY, RESPONSE_KEY
from gradeloom.operators.packing import UNPACKED_ATTEMPT, pack, unpack
from gradeloom.operators.skew import lookup_join


def find_total_mismatches(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return attempts whose total is null or differs from their deduplicated responses' sum."""
    response_totals = (
        unpack(pack(responses.select(*RESPONSE_KEY, "points")))
        .groupBy(*UNPACKED_ATTEMPT)
        .agg(F.sum("points").alias("item_points"), count("*").alias("n_responses"))
    )
    attempt_totals = attempts.select(*ATTEMPT_KEY, "candidate_id", "points").distinct()
    compared = attempt_totals.join(response_totals, ATTEMPT_KEY, "left").select(
        *attempt_totals.columns,
        coalesce_zero("item_points").alias("item_points"),
        (col("points") - coalesce_zero("item_points")).alias("difference"),
        coalesce_zero("n_responses").alias("n_responses"),
    )
    return compared.filter(~col("difference").eqNullSafe(0))


def find_enemy_conflicts(
    enemy_pairs: DataFrame, items: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return enemy pairs that share an exam, with the number of attempts shown both items."""
    conflict_key = [*ITEM_KEY, "enemy_id"]
    exam_items = items.select(*ITEM_KEY)
    conflicts = lookup_join(
        lookup_join(
            exam_items, _orient_pairs_by_frequency(enemy_pairs, exam_items), ["item_id"]
        ),
        _rename_item_to_enemy(exam_items),
        [*EXAM_KEY, "enemy_id"],
        "left_semi",
    )
    presented = pack(
        responses.filter(col("presented_order").isNotNull()).select(*RESPONSE_KEY)
    )
    overlaps = lookup_join(
        lookup_join(presented, conflicts, ITEM_KEY),
        _rename_item_to_enemy(presented).withColumnRenamed("bits", "enemy_bits"),
        [*EXAM_KEY, "enemy_id", "block"],
    )
    n_attempts = F.sum(bit_count(col("bits").bitwiseAND(col("enemy_bits")))).alias(
        "n_attempts"
    )
    return conflicts.join(
        overlaps.groupBy(*conflict_key).agg(n_attempts), conflict_key, "left"
    ).select(
        *EXAM_KEY,
        least("item_id", "enemy_id").alias("item_a"),
        greatest("item_id", "enemy_id").alias("item_b"),
        coalesce_zero("n_attempts").alias("n_attempts"),
    )


def _rename_item_to_enemy(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("item_id", "enemy_id")


def _orient_pairs_by_frequency(
    enemy_pairs: DataFrame, exam_items: DataFrame
) -> DataFrame:
    """Deduplicate the pairs, putting the item that appears in fewer exams in ``item_id``.

    Conflicts are found by joining on ``item_id``. A frequently used item with many enemies would
    otherwise fan out to the cross product of its exams and its enemies.
    """
    usage = exam_items.groupBy("item_id").agg(
        struct(count("*"), "item_id").alias("usage")
    )
    pairs = enemy_pairs.filter(col("item_id") != col("enemy_id"))
    pairs = lookup_join(pairs, usage, ["item_id"])
    pairs = lookup_join(pairs, usage.toDF("enemy_id", "enemy_usage"), ["enemy_id"])
    return pairs.select(
        least("usage", "enemy_usage")["item_id"].alias("item_id"),
        greatest("usage", "enemy_usage")["item_id"].alias("enemy_id"),
    ).distinct()
