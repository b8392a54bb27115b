"""Find repeated byte strings using distributed suffix arrays.

Corpus suffixes are partitioned into buckets by a minimizer: a content-defined anchor within their
first ``min_length`` bytes. Suffixes with a common prefix of that length therefore land in the same
bucket, and adjacent suffixes are usually shuffled together as one short excerpt. Bucket sizes are
counted first, so unique text is never shuffled. Each remaining bucket gets an enhanced suffix
array, whose interval tree yields the maximal repeats and all their occurrences (``interval_tree``).

A skewed bucket (more than ``bucket_rows`` excerpts) is deduplicated first: identical excerpts are
replaced by one representative with a count. If the bucket is still too large, it is recursively
split on a longer key around the anchor. The representatives then go through the same suffix array
scan, and their results are joined back to every excerpt they represent.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_set,
    explode,
    expr,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    size,
    struct,
    unhex,
)

from gradeloom.llm.arrays import (
    CACHE_CHUNK_ITEMS,
    GOLDEN_RATIO_64,
    split_by_size,
    distinct_rows,
    find_segment_indices,
    concat_ranges,
    run_bounds,
)
from gradeloom.llm.blocks import Block, Blocks
from gradeloom.llm.excerpts import SPAN_SCHEMA, build_excerpts
from gradeloom.llm.interval_tree import (
    build_enhanced_suffix_array,
    find_maximal_repeats,
)
from gradeloom.llm.tables import (
    shuffle_partitions,
    materialize,
    make_arrow_table_builder,
)
from gradeloom.llm.texts import Texts
from gradeloom.operators.skew import lookup_join

# ``anchor`` is the offset of the minimizer within the excerpt; ``crowded`` flags skewed buckets.
_RUNS_SCHEMA = "home long, origins array<long>, excerpt binary, bucket long, anchor long, crowded boolean"
_ORIGINS_PER_ROW = 4096
_NARROWING_FACTOR = 6
_SCAN_BYTES = 1 << 19
_OCCURRENCE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Repeats:
    """Repeats in a batch of excerpts. Repeat ``i`` occurs at the next ``sizes[i]`` ``positions``."""

    excerpts: pa.Table
    texts: Texts
    lengths: np.ndarray
    sizes: np.ndarray
    positions: np.ndarray


def find_repeats(
    blocks: Blocks,
    min_length: int,
    bucket_rows: int,
    report: Callable[[Repeats], Mapping],
    unite: bool = False,
) -> DataFrame:
    """Find the repeats in every bucket and convert them to ``SPAN_SCHEMA`` rows with ``report``.

    Set ``unite`` if only the covered bytes matter. Each representative's spans are then merged into
    one before being joined back to its duplicates, regardless of how many distinct repeats it
    shares with its near-duplicates.
    """
    if min_length < 1:
        raise ValueError("a repeat has at least one byte")
    search = _RepeatSearch(min_length, max(1, bucket_rows), report, unite)
    excerpts = materialize(
        blocks.with_counts(
            partial(_anchored_runs, min_length=min_length),
            partial(
                _build_candidate_excerpts,
                min_length=min_length,
                bucket_rows=search.bucket_rows,
            ),
            _RUNS_SCHEMA,
            bytes_per_key=max(1, min_length / 4),
        )
    )
    spans = _scan(search, excerpts.filter("NOT crowded"))
    skewed = excerpts.filter("crowded")
    return (
        spans
        if skewed.isEmpty()
        else spans.union(_by_stand_ins(search, skewed, min_length))
    )


@dataclass(frozen=True)
class _RepeatSearch:
    min_length: int
    bucket_rows: int
    report: Callable[[Repeats], Mapping]
    unite: bool


def _scan(search: _RepeatSearch, excerpts: DataFrame) -> DataFrame:
    """Scan each bucket's suffix array for repeats.

    ``home`` is an excerpt's source block and ``origins`` lists its offsets in that block.
    """
    build_table = make_arrow_table_builder(SPAN_SCHEMA)

    def scan_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in _rebatch_by_bucket(batches):
            for repeats in _find_repeats_in_excerpts(buckets, search.min_length):
                yield from build_table(search.report(repeats)).to_batches()

    return (
        excerpts.select("home", explode("origins").alias("origin"), "excerpt", "bucket")
        .repartition(shuffle_partitions(excerpts.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(scan_buckets, SPAN_SCHEMA)
    )


def _by_stand_ins(search: _RepeatSearch, excerpts: DataFrame, width: int) -> DataFrame:
    """Scan skewed buckets using one representative per distinct excerpt.

    Each excerpt has at most ``width`` suffixes. Counts are capped at two, since more copies would
    reveal no new repeats. Each representative gets its own synthetic ``home`` id.
    """
    distinct_excerpts = materialize(
        excerpts.groupBy("bucket", "anchor", "excerpt")
        .agg(least(F.sum(size("origins")), lit(2)).cast("int").alias("count"))
        .withColumns({"home": monotonically_increasing_id(), "kind": _excerpt_hash()})
    )
    representatives = distinct_excerpts.withColumn(
        "origins", array_repeat(lit(0).cast("long"), "count")
    )
    skewed_buckets = materialize(
        distinct_excerpts.groupBy("bucket")
        .count()
        .filter(col("count") > search.bucket_rows)
    )
    if width == 1 or skewed_buckets.isEmpty():
        spans = _scan(search, representatives)
    else:
        unskewed, skewed = (
            lookup_join(representatives, skewed_buckets, ["bucket"], how)
            for how in ("anti", "semi")
        )
        width = -(-width // _NARROWING_FACTOR)
        rebucketed = _split_excerpts(skewed, search.min_length, width)
        spans = _scan(search, unskewed).union(_by_stand_ins(search, rebucketed, width))
    # An excerpt is shorter than two repeats, so all of its spans overlap and merge into one span.
    merged_span = array(
        struct(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    spans_agg = merged_span if search.unite else collect_set(struct("start", "end"))
    spans_by_id = spans.groupBy(col("block").alias("home")).agg(
        spans_agg.alias("spans")
    )
    spans_by_hash = materialize(
        spans_by_id.join(distinct_excerpts, "home").select("kind", "spans")
    )
    return (
        lookup_join(
            excerpts.select("home", "origins", _excerpt_hash().alias("kind")),
            spans_by_hash,
            ["kind"],
        )
        .select("home", "spans", explode("origins").alias("origin"))
        .select("home", "origin", inline("spans"))
        .selectExpr("home AS block", "origin + start AS start", "origin + end AS end")
    )


def _split_excerpts(excerpts: DataFrame, min_length: int, width: int) -> DataFrame:
    """Split excerpts into bands of ``width`` suffixes by distance from the anchor.

    The new bucket key hashes the bytes that all suffixes in a band share within their first
    ``min_length`` bytes. At width 1 that is the entire prefix, so no bucket can remain skewed.
    """
    band_end = f"anchor - band * {width}"
    last_start = f"length(excerpt) - {min_length}"
    bands = f"sequence((anchor - ({last_start})) div {width}, anchor div {width})"
    shared_bytes = f"substring(excerpt, int({band_end}) + 1, {min_length - width + 1})"
    return (
        excerpts.selectExpr("*", f"explode({bands}) AS band")
        .withColumn("first", expr(f"int(greatest(0, {band_end} - {width - 1}))"))
        .withColumn("n_more", expr(f"int(least({last_start}, {band_end})) - first"))
        .selectExpr(
            "home",
            "transform(origins, origin -> origin + first) AS origins",
            f"substring(excerpt, first + 1, n_more + {min_length}) AS excerpt",
            f"xxhash64(band, {shared_bytes}) AS bucket",
            "anchor - first AS anchor",
        )
    )


def _excerpt_hash() -> Column:
    """Return a 128-bit hash of the excerpt's bytes, which also determine its bucket and anchor."""
    return unhex(md5("excerpt"))


def _anchored_runs(texts: Texts, min_length: int):
    """Find runs of consecutive suffixes that share an anchor, keyed by the anchor's hash."""
    anchor_length = max(1, min_length // 3)
    change_points, anchors = _minimizers(
        texts, anchor_length, min_length - anchor_length + 1
    )
    too_short_from = np.maximum(texts.bounds[1:] - min_length + 1, texts.bounds[:-1])
    split_points = np.sort(
        np.concatenate([change_points, texts.bounds, too_short_from])
    )
    split_points = split_points[run_bounds(split_points)[:-1]]
    is_long_enough = (
        split_points[:-1]
        < too_short_from[find_segment_indices(split_points[:-1], texts.bounds)]
    )
    starts = split_points[:-1][is_long_enough]
    stops = split_points[1:][is_long_enough]
    anchors = anchors[find_segment_indices(starts, change_points)]
    keys = texts.hashes(anchors, anchors + anchor_length)
    return keys[:, None], (texts, starts, stops, keys, anchors)


def _minimizers(
    texts: Texts, anchor_length: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute minimizers over a sliding window of ``choices`` positions.

    Returns the offsets at which the minimizer changes and the new minimizer position at each one.
    Positions are ranked by a hash of their anchor's leading bytes, with ties going to the leftmost.
    """
    octets = texts.octets()
    multiplier = (GOLDEN_RATIO_64 << 8 * max(0, 8 - anchor_length)) % (1 << 64)
    offsets = np.arange(CACHE_CHUNK_ITEMS + choices - 1, dtype=np.uint64)
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for start in range(0, len(texts.data) - choices + 1, CACHE_CHUNK_ITEMS):
        minima = octets[start : start + len(offsets)] * multiplier
        minima &= 0xFFFFFFFF00000000
        minima |= offsets[: len(minima)]
        window_size = 1
        while window_size < choices:
            step = min(window_size, choices - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        run_starts = run_bounds(minima)[:-1]
        change_points.append(start + run_starts)
        anchors.append(start + (minima[run_starts] & 0xFFFFFFFF).astype(np.int64))
    return np.concatenate(change_points), np.concatenate(anchors)


def _build_candidate_excerpts(
    block: Block, found: tuple, counts: np.ndarray, min_length: int, bucket_rows: int
) -> Mapping:
    """Build excerpts for runs in non-singleton buckets, grouping duplicates in skewed buckets."""
    texts, starts, stops, keys, anchors = found
    ends = stops + min_length - 1
    skewed_idx = np.flatnonzero(counts > bucket_rows)
    hash_halves = [
        texts.hashes(starts[skewed_idx], ends[skewed_idx], seed) for seed in (1, 2)
    ]
    group_ids = -1 - np.arange(len(starts))[::-1]
    group_ids[skewed_idx] = distinct_rows(np.column_stack(hash_halves))[1]
    runs = np.flatnonzero(counts > 1)
    runs = runs[np.argsort(group_ids[runs], kind="stable")]
    bounds = np.union1d(
        run_bounds(group_ids[runs]), np.arange(0, len(runs), _ORIGINS_PER_ROW)
    )
    representatives = runs[bounds[:-1]]
    return {
        **build_excerpts(block, texts, starts[representatives], ends[representatives]),
        "origins": pa.ListArray.from_arrays(bounds, starts[runs]),
        "bucket": keys[representatives].view(np.int64),
        "anchor": anchors[representatives] - starts[representatives],
        "crowded": counts[representatives] > bucket_rows,
    }


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch excerpts sorted by bucket into small tables, never splitting a bucket."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.table(batch)])
        bounds = run_bounds(table["bucket"].to_numpy())[:-1]
        for chunk in split_by_size(
            np.diff(Texts.of(table["excerpt"]).bounds[bounds]), _SCAN_BYTES
        ):
            yield table[bounds[chunk.start] : bounds[chunk.stop]]
        pending = [table[bounds[-1] :]]
    yield from pending


def _find_repeats_in_excerpts(excerpts: pa.Table, min_length: int) -> Iterator[Repeats]:
    texts = Texts.of(excerpts["excerpt"])
    suffix_array = build_enhanced_suffix_array(texts, min_length)
    lengths, interval_starts, sizes = find_maximal_repeats(suffix_array, min_length).T
    for chunk in split_by_size(sizes, _OCCURRENCE_BATCH_SIZE):
        positions = suffix_array.positions[
            concat_ranges(interval_starts[chunk], sizes[chunk])
        ]
        yield Repeats(excerpts, texts, lengths[chunk], sizes[chunk], positions)
