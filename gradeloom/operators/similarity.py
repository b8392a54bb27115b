"""Find candidates in an exam with near-identical mistakes, using MinHash LSH to avoid a cross join.

1. Deduplicate identical mistake sets into one *pattern* each. An exam whose patterns fit in one
   tile is treated as a single bucket and skips to step 4.
2. Compute one MinHash signature per pattern and band, from the lowest few mistake hashes under that
   band's seed. Similar patterns collide in at least one band with high probability.
3. Split oversized buckets by prefix filtering on each pattern's rarest mistakes. Similar patterns
   always share a prefix token, so no matches are lost, and very common mistakes (e.g. from a wrong
   answer key) cannot group unrelated patterns. Buckets that are still oversized are split again on
   the next shared mistake, and any that remain are tiled across tasks.
4. Prune the pairs in each bucket with a size filter and a bitmap filter. These remove nearly all
   dissimilar pairs without introducing false negatives.
5. Verify the remaining pairs with exact Jaccard similarity and expand them to candidate pairs.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from gradeloom.model import EXAM_KEY, ITEM_KEY
from gradeloom.operators.choices import choice_items
from gradeloom.operators.lots import SHEET, in_lots, with_questions
from gradeloom.operators.normalise import filter_marked_responses
from gradeloom.operators.skew import repartition_for_expansion, lookup_join
from gradeloom.workspace import materialise

_PATTERN_KEY = [*EXAM_KEY, "pattern"]
_MEMBER_COLUMNS = [*_PATTERN_KEY, "size", "bitmap", "bucket", "count"]
_SIGNATURE_LENGTH = 6
_MAX_FALSE_NEGATIVE_RATE = 0.002
_TILE_SIZE = 256
_CROWDED = 32
_MAX_EXTRA_SPLITS = 3
_BITMAP_WORDS = 2


def similar_answer_sheets(
    items: DataFrame,
    responses: DataFrame,
    min_mistakes: int = 8,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find candidate pairs whose mistake sets have a Jaccard similarity >= ``min_similarity``.

    A mistake is a marked response to a choice item that earned less than the maximum. There are no
    false positives, and the reported metrics are exact. The false negative rate is at most 0.2% at
    the threshold, much lower for more similar pairs, and zero for identical sets.
    """
    threshold = Fraction(str(min_similarity))
    mistake_sets = materialise(_build_mistake_sets(items, responses, min_mistakes))
    patterns = materialise(
        mistake_sets.groupBy(*_PATTERN_KEY, "mistakes").agg(
            count("*").alias("n_members")
        )
    )
    n_splits = min(_MAX_EXTRA_SPLITS, math.ceil(min_mistakes * threshold) - 1)
    with_counts = lookup_join(
        patterns, materialise(patterns.groupBy(*EXAM_KEY).count()), EXAM_KEY
    )
    small_exams = with_counts.filter(col("count") <= _TILE_SIZE)
    large_exams = with_counts.filter(col("count") > _TILE_SIZE)
    buckets = _buckets(
        materialise(_with_signatures(large_exams, min_mistakes, threshold)), n_splits
    )
    unverified_pairs = _leads(
        _bucket_by_exam(small_exams).union(buckets.select(*_MEMBER_COLUMNS)), threshold
    )
    return _expand_to_candidate_pairs(
        _similar_patterns(unverified_pairs, patterns, threshold), patterns, mistake_sets
    )


def _build_mistake_sets(
    items: DataFrame, responses: DataFrame, min_mistakes: int
) -> DataFrame:
    """Collect each candidate's ``mistakes`` as 64-bit hashes to avoid shuffling response text."""
    answered, batches = in_lots(
        filter_marked_responses(responses).filter(col("response").isNotNull())
    )
    token = xxhash64(*ITEM_KEY, "response").alias("token")
    tokens = answered.select(*SHEET, "item_id", "points", token)
    return (
        with_questions(
            tokens, batches, choice_items(items).select(*ITEM_KEY, "max_points")
        )
        .filter(col("points") < col("question.max_points"))
        .groupBy(*SHEET)
        .agg(sort_array(collect_set("token")).alias("mistakes"))
        .drop("lot")
        .filter(size("mistakes") >= min_mistakes)
        .withColumn("pattern", unhex(md5(col("mistakes").cast("string"))))
    )


def _bucket_by_exam(patterns: DataFrame) -> DataFrame:
    """Assign patterns to one bucket per exam. The input must include the per-exam ``count``."""
    bucket_columns = {
        "size": size("tokens"),
        "bitmap": _bitmap(),
        "bucket": xxhash64(*EXAM_KEY),
    }
    return (
        patterns.withColumnRenamed("mistakes", "tokens")
        .withColumns(bucket_columns)
        .select(*_MEMBER_COLUMNS)
    )


def _with_signatures(
    patterns: DataFrame, min_mistakes: int, threshold: Fraction
) -> DataFrame:
    """Compute each pattern's ``signatures``, ``size``, ``bitmap`` and rarest-first prefix ``rare``.

    ``spare`` is the maximum number of its mistakes that a matching pattern may lack. Prefix tokens
    are replicated to every bucket, so they are truncated to 16 bits. Collisions only make buckets
    larger.
    """
    tokens = patterns.select(*_PATTERN_KEY, explode("mistakes").alias("token"))
    rarest_first = (
        lookup_join(tokens, tokens.groupBy("token").count(), ["token"], "left")
        .groupBy(*_PATTERN_KEY)
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens")
        )
    )
    max_distance = 1 - threshold
    max_missing = floor(
        size("tokens") * max_distance.numerator / max_distance.denominator
    ).cast("int")
    prefix = F.slice("tokens", 1, max_missing + 1 + _MAX_EXTRA_SPLITS)
    return repartition_for_expansion(rarest_first, ["pattern"]).select(
        *_PATTERN_KEY,
        size("tokens").alias("size"),
        _bitmap().alias("bitmap"),
        max_missing.alias("spare"),
        transform(prefix, lambda token: shiftright(token, 48).cast("short")).alias(
            "rare"
        ),
        _minhash_signatures(min_mistakes, threshold).alias("signatures"),
    )


def _bitmap() -> Column:
    return array(*map(_bitmap_word, range(_BITMAP_WORDS)))


def _bitmap_word(number: int) -> Column:
    """Build one 64-bit word of the XOR bitmap, in which each token toggles the bit it hashes to."""
    word_tokens = f"filter(tokens, token -> pmod(shiftright(token, 6), {_BITMAP_WORDS}) = {number})"
    return expr(
        f"aggregate({word_tokens}, 0L, (bits, token) -> bits ^ shiftleft(1L, int(token & 63)))"
    )


def _buckets(signed: DataFrame, n_splits: int) -> DataFrame:
    """Assign patterns to LSH buckets, splitting oversized buckets and dropping singletons.

    Each row includes its ``bucket`` and that bucket's size as ``count``.
    """
    bands = signed.withColumn("bucket", explode("signatures")).drop("signatures")
    pending = materialise(_filter_shared_buckets(bands))
    completed = []
    for _ in range(1 + n_splits):
        oversized = pending.filter(col("count") > _CROWDED)
        if oversized.isEmpty():
            break
        completed.append(pending.filter(col("count") <= _CROWDED))
        pending = materialise(_filter_shared_buckets(_split_by_next_mistake(oversized)))
    return reduce(DataFrame.unionByName, completed, pending)


def _filter_shared_buckets(df: DataFrame) -> DataFrame:
    """Keep buckets with at least two rows, adding the bucket size as ``count``.

    Spark underestimates the size of the exploded input, so a merge hint prevents a broadcast join.
    """
    shared_buckets = df.groupBy("bucket").count().filter(col("count") > 1)
    return lookup_join(df, shared_buckets.hint("merge"), ["bucket"])


def _split_by_next_mistake(df: DataFrame) -> DataFrame:
    """Explode into one sub-bucket per possible next shared token. Skipped tokens reduce ``spare``."""
    next_tokens = posexplode(F.slice("rare", 1, col("spare") + 1)).alias(
        "skipped", "token"
    )
    skipped = col("skipped")
    updated_columns = {
        "bucket": xxhash64("bucket", "token"),
        "spare": col("spare") - skipped,
        "rare": F.slice("rare", skipped + 2, size("rare")),
    }
    return (
        df.select("*", next_tokens)
        .withColumns(updated_columns)
        .drop("count", "skipped", "token")
    )


def _leads(buckets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct patterns that share a bucket and pass the size and bitmap filters."""
    n_tiles = ceil(col("count") / _TILE_SIZE)
    tile_index = pmod(xxhash64("pattern"), n_tiles)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    tile_key = [*EXAM_KEY, "bucket", "row", "column"]
    pattern_columns = ["pattern", "size", "bitmap"]
    left = buckets.select(
        *EXAM_KEY, "bucket", tile_index, all_tiles, *pattern_columns
    ).toDF(*tile_key, *pattern_columns)
    right = buckets.select(*EXAM_KEY, "bucket", all_tiles, tile_index, *pattern_columns)
    right = right.toDF(*tile_key, "other", "other_size", "other_bitmap")
    word_indices = range(_BITMAP_WORDS)
    hamming_distance = sum(
        expr(f"bit_count(bitmap[{i}] ^ other_bitmap[{i}])") for i in word_indices
    )
    total_size = col("size") + col("other_size")
    diff_lower_bound = greatest(
        hamming_distance, F.abs(col("size") - col("other_size"))
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return (
        repartition_for_expansion(left, tile_key)
        .join(repartition_for_expansion(right, tile_key), tile_key)
        .filter(col("pattern") < col("other"))
        .filter(
            diff_lower_bound * max_diff_ratio.denominator
            <= total_size * max_diff_ratio.numerator
        )
        .select(*_PATTERN_KEY, "other")
        .distinct()
    )


def _minhash_signatures(min_mistakes: int, threshold: Fraction) -> Column:
    """Build one signature per band, with enough bands to meet ``_MAX_FALSE_NEGATIVE_RATE``.

    Two sets collide in a band if the lowest-hashing tokens of their union are all shared. The
    worst case is the smallest pair of sets that just meets the threshold.
    """
    min_overlap = math.ceil(2 * min_mistakes * threshold / (1 + threshold))
    signature_length = min(_SIGNATURE_LENGTH, max(1, int(min_overlap * threshold)))
    union_size = min_overlap / threshold
    collision_prob = math.prod(
        (min_overlap - i) / (union_size - i) for i in range(signature_length)
    )
    n_bands = (
        1
        if collision_prob == 1
        else math.ceil(
            math.log(_MAX_FALSE_NEGATIVE_RATE) / math.log(1 - collision_prob)
        )
    )

    def compute_signature(band: Column) -> Column:
        hashes = transform("tokens", lambda token: xxhash64(band, token))
        return xxhash64(F.slice(sort_array(hashes), 1, signature_length))

    return transform(sequence(lit(1), lit(n_bands)), compute_signature)


def _similar_patterns(
    leads: DataFrame, patterns: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity, adding a self-pair for each multi-member pattern."""
    shared_patterns = patterns.filter(col("n_members") > 1)
    pairs = leads.union(
        shared_patterns.select(*_PATTERN_KEY, col("pattern").alias("other"))
    )
    other_patterns = patterns.withColumnsRenamed(
        {"pattern": "other", "mistakes": "other_mistakes"}
    )
    pairs = lookup_join(
        lookup_join(pairs, patterns.drop("n_members"), _PATTERN_KEY),
        other_patterns,
        [*EXAM_KEY, "other"],
    )
    n_shared = size(array_intersect("mistakes", "other_mistakes")).cast("long")
    union_size = size("mistakes") + size("other_mistakes") - n_shared
    return pairs.filter(
        n_shared * threshold.denominator >= union_size * threshold.numerator
    ).select(
        *_PATTERN_KEY,
        "other",
        "n_members",
        n_shared.alias("n_shared"),
        (n_shared / union_size).alias("similarity"),
    )


def _expand_to_candidate_pairs(
    matches: DataFrame, patterns: DataFrame, mistake_sets: DataFrame
) -> DataFrame:
    """Expand pattern pairs to candidate pairs, salting the join to spread out large patterns."""
    n_tiles = ceil(col("n_members") / _TILE_SIZE)
    members = mistake_sets.select(*_PATTERN_KEY, "candidate_id")
    tiled_members = lookup_join(
        members, patterns.drop("mistakes"), _PATTERN_KEY
    ).select(
        *EXAM_KEY,
        col("pattern").alias("other"),
        pmod(xxhash64("candidate_id"), n_tiles).alias("tile"),
        col("candidate_id").alias("other_id"),
    )
    return (
        lookup_join(members, matches, _PATTERN_KEY)
        .withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
        .join(tiled_members, [*EXAM_KEY, "other", "tile"])
        .filter(
            (col("pattern") != col("other")) | (col("candidate_id") < col("other_id"))
        )
        .select(
            *EXAM_KEY,
            least("candidate_id", "other_id").alias("candidate_a"),
            greatest("candidate_id", "other_id").alias("candidate_b"),
            "n_shared",
            "similarity",
        )
    )
