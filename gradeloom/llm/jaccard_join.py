"""Exact Jaccard similarity self-join of documents over their word shingles.

The join uses prefix filtering: under any global ordering of shingles, two sufficiently similar sets
must share a shingle among the first few of each, their *prefixes*. Since this holds for every
ordering, the join uses several (Rong et al., "Efficient and scalable processing of string
similarity join", 2013): the first generates candidate pairs, and only pairs whose prefixes also
overlap under all the others are verified against the full sets. Every ordering puts rare shingles
first, by corpus-wide frequency, but each buckets the frequencies and breaks ties differently.

Identical sets are deduplicated before the join, and documents whose prefix shingles occur nowhere
else are skipped. Texts generated from one template share prefix shingles under every ordering, so
each set also has a small bitmap *sketch* that gives an upper bound on its overlap with another set
and prunes such pairs before they are shuffled (Sandes et al., "Bitmap filter", 2020). Shingles are
compared by 64-bit hashes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from gradeloom.llm.arrays import (
    lengths_to_bounds,
    hash_windows,
    mix64,
    concat_ranges,
    sort_segments,
    segment_sums,
)
from gradeloom.llm.blocks import Block, Blocks
from gradeloom.llm.tables import OperatorInput, materialize
from gradeloom.llm.texts import Texts
from gradeloom.operators.components import connected_components
from gradeloom.operators.skew import repartition_for_expansion, lookup_join

_BYTES_PER_SHINGLE = 5
_TILE_SIDE = 512
# Stored as struct fields: the code generated to compare this many array elements is too large to
# compile.
_SKETCH_COLUMNS = [f"w{i}" for i in range(24)]


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    n_orders: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] | None = None,
    count_links: bool = False,
) -> DataFrame:
    """Group documents into connected components, linking pairs with similarity >= ``threshold``.

    A document's shingle set is its distinct ``width``-word n-grams, with ASCII letters lowercased.
    A shorter text is a single shingle. A null or blank text has no shingles and matches nothing,
    not even its own duplicates. Other repeated rows are linked like any exact duplicates. Texts are
    never truncated and need about 50 times their size in memory. Empty input gives empty output.

    The cost per member does not grow with group size: each set is first compared with one central
    set per prefix shingle, and then only with sets outside its component. With ``count_links``,
    every link between distinct sets is verified instead, which is quadratic in the number of
    distinct sets in a group.

    Returns:
        One row per input row: the carried columns, ``n_shingles``, ``component_id`` (the smallest
        id in the group; null only if all ids are null), ``component_size`` and ``kept``, which is
        true for exactly one row per group, a row with that id. With ``count_links``, also
        ``n_links``: the number of other rows directly linked to it, including exact duplicates.
    """
    output_cols = ["n_shingles", "component_id", "component_size", "kept"]
    source = OperatorInput(
        docs, carry, [*output_cols, "n_links"] if count_links else output_cols
    )
    grouped = _group_near_duplicates(
        source, threshold, width, n_orders, id_col, text_col, count_links
    )
    return source.result(grouped)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    n_orders: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks ``kept``, with the schema of ``docs``."""
    source = OperatorInput(docs, None, ())
    grouped = _group_near_duplicates(
        source, threshold, width, n_orders, id_col, text_col
    )
    return source.result(grouped.filter("kept"))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    n_orders: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, as defined in ``near_duplicate_groups``.

    Documents with identical sets form an equivalence class, identified by its smallest id.

    Returns:
        The pairs (``class_a``, ``class_b``, ``similarity``), and the ``class_id`` of every row.
    """
    source = OperatorInput(docs, (), ())
    blocks = Blocks.of(
        source.select(text_col, id=source[id_col]), source.hidden(text_col)
    )
    index = _Index.of(blocks, threshold, width, n_orders)
    members = materialize(index.members())
    classes = materialize(members.groupBy("node").agg(F.min("id").alias("class_id")))
    links = index.all_links()
    for side in ("a", "b"):
        links = lookup_join(links, classes.toDF(side, f"id_{side}"), [side])
    singletons = index.profiles.filter(col("set_key").isNull()).select("id", "id")
    pairs = links.selectExpr(
        "least(id_a, id_b) AS class_a", "greatest(id_a, id_b) AS class_b", "similarity"
    )
    membership = (
        lookup_join(members, classes, ["node"])
        .select("id", "class_id")
        .union(singletons)
    )
    return pairs, membership.toDF(id_col, "class_id")


def _group_near_duplicates(
    source: OperatorInput,
    threshold: float,
    width: int,
    n_orders: int,
    id_col: str,
    text_col: str,
    count_links: bool = False,
) -> DataFrame:
    blocks = Blocks.of(
        source.select(text_col, id=source[id_col]), source.hidden(text_col)
    )
    index = _Index.of(blocks, threshold, width, n_orders)
    if count_links:
        links = materialize(index.all_links().select("a", "b"))
        components = materialize(connected_components(links))
        members = _with_link_counts(materialize(index.members()), links)
    else:
        components = index.components()
        members = index.members().withColumn("n_links", lit(None).cast("long"))

    members = materialize(_with_component_ids(members, components))
    groups = members.groupBy("component").agg(
        F.min(struct(col("id").isNull(), "id", "row_id")).alias("head"),
        count("*").alias("component_size"),
    )
    assignments = lookup_join(members, groups, ["component"]).select(
        "block",
        "row_id",
        "n_shingles",
        col("head.id").alias("component_id"),
        "component_size",
        (col("head.row_id") == col("row_id")).alias("kept"),
        "n_links",
    )
    singletons = index.profiles.filter(col("set_key").isNull()).select(
        "block", "row_id", "n_shingles", "id", lit(1), lit(True), lit(0)
    )
    return blocks.attach(assignments.union(singletons), source.carried)


@dataclass(frozen=True)
class _Index:
    """The shingle sets of a corpus and an inverted index of their prefixes in the first ordering.

    Attributes:
        profiles: one row per document. ``set_key`` is null if it cannot match any other document.
        nodes: one row per ``set_key``, with ``node``, the row id of its representative document.
        postings: one row per ``node`` and prefix ``token``, with the set's ``size``, the number of
            shingles from that token onward (``rest``), and the ``node``, ``size`` and ``rest`` of
            the token's most central set.
    """

    profiles: DataFrame
    nodes: DataFrame
    postings: DataFrame
    threshold: Fraction
    n_orders: int

    @classmethod
    def of(
        cls, blocks: Blocks, threshold: float, width: int, n_orders: int
    ) -> "_Index":
        if not 0 < threshold <= 1 or width < 1 or n_orders < 2:
            raise ValueError(
                "need a threshold in (0, 1], a positive width and two orders or more"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        schema = "block long, n_shingles long, set_key binary, shared array<long>, n_shared long"
        schema += f", sketch struct<{' long, '.join(_SKETCH_COLUMNS)} long>" + "".join(
            f", prefix_{order} array<{'int' if order else 'long'}>"
            for order in range(n_orders)
        )
        profiles = materialize(
            blocks.with_counts(
                partial(_build_shingle_sets, width=width),
                partial(
                    _build_set_profiles, threshold=exact_threshold, n_orders=n_orders
                ),
                schema,
                _BYTES_PER_SHINGLE,
                carry=["row_id", "id"],
            )
        )
        linkable = profiles.filter(col("set_key").isNotNull())
        nodes = materialize(
            linkable.groupBy("set_key").agg(F.min("row_id").alias("node"))
        )
        sets = linkable.withColumnRenamed("row_id", "node").join(
            nodes, "node", "left_semi"
        )
        return cls(
            profiles,
            nodes,
            materialize(_filter_postings(sets, exact_threshold)),
            exact_threshold,
            n_orders,
        )

    def members(self) -> DataFrame:
        """Return the documents that may have links, each with the ``node`` of its set."""
        documents = self.profiles.select(
            "block", "row_id", "id", "n_shingles", "set_key"
        )
        return lookup_join(documents, self.nodes, ["set_key"]).drop("set_key")

    def components(self) -> DataFrame:
        """Return the ``component`` of each linked ``node``, without verifying every link."""
        links = materialize(self.verified(self.pairs_with_centres()))
        components = materialize(connected_components(links.select("a", "b")))
        cross_links = materialize(
            self.verified(
                self.pairs_across(_with_component_ids(self.postings, components))
            )
        )
        if cross_links.isEmpty():
            return components
        return materialize(
            connected_components(links.union(cross_links).select("a", "b"))
        )

    def all_links(self) -> DataFrame:
        """Return every link between two nodes exactly once."""
        singleton_postings = self.postings.withColumn("component", col("node"))
        return self.verified(self.pairs_across(singleton_postings))

    def pairs_with_centres(self) -> DataFrame:
        """Generate at most one candidate per posting: its set and the token's most central set."""
        pairs = self.postings.filter(
            (col("node") != col("centre_node")) & self._within_reach("", "centre_")
        ).selectExpr(
            "node AS a", "centre_node AS b", "size AS a_size", "centre_size AS b_size"
        )
        with_sketches = self._with(pairs.distinct(), ["n_shared", "sketch"])
        return with_sketches.filter(self._sketches_agree()).select("a", "b")

    def pairs_across(self, postings: DataFrame) -> DataFrame:
        """Generate all candidate pairs whose postings have different ``component`` values.

        The largest component of a posting list is never joined with itself, and long lists are
        split into square tiles that are distributed across tasks.
        """
        token_stats = materialize(
            postings.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                max_by("component", "count").alias("largest"),
                ceil((F.sum("count") - F.max("count")) / _TILE_SIDE).alias("tiles_a"),
                ceil(F.sum("count") / _TILE_SIDE).alias("tiles_b"),
            )
            .filter(col("tiles_a") > 0)
        )
        columns = ["node", "size", "rest", "component"]
        sketches = self.profiles.filter(col("set_key").isNotNull()).select(
            col("row_id").alias("node"), "n_shared", "sketch"
        )
        cross_postings = materialize(
            lookup_join(postings.select("token", *columns), token_stats, ["token"])
        )
        cross_postings = lookup_join(
            cross_postings,
            materialize(sketches.join(cross_postings, "node", "left_semi")),
            ["node"],
        )
        columns += ["n_shared", "sketch"]
        cross_postings = cross_postings.withColumn(
            "outside", col("component") != col("largest")
        )

        def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            replicated = df.select(
                "token",
                pmod(xxhash64("node"), f"tiles_{side}").alias(f"tile_{side}"),
                explode(sequence(lit(0), col(f"tiles_{other_side}") - 1)).alias(
                    f"tile_{other_side}"
                ),
                *(col(name).alias(f"{side}_{name}") for name in [*columns, "outside"]),
            )
            return repartition_for_expansion(replicated, ["token", "tile_a", "tile_b"])

        return (
            replicate_to_tiles(cross_postings.filter("outside"), "a", "b")
            .join(
                replicate_to_tiles(cross_postings, "b", "a"),
                ["token", "tile_a", "tile_b"],
            )
            .filter("a_component != b_component AND (NOT b_outside OR a_node < b_node)")
            .filter(self._within_reach("a_", "b_") & self._sketches_agree())
            .selectExpr("greatest(a_node, b_node) AS a", "least(a_node, b_node) AS b")
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs ``a``, ``b`` that pass the other prefix filters and the exact check."""
        prefix_cols = [f"prefix_{order}" for order in range(1, self.n_orders)]
        prefixes_overlap = reduce(
            and_, (arrays_overlap(f"a_{c}", f"b_{c}") for c in prefix_cols)
        )
        filtered_pairs = self._with(candidates.distinct(), prefix_cols).filter(
            prefixes_overlap
        )
        overlaps = self._with(
            filtered_pairs.select("a", "b"), ["n_shingles", "shared"]
        ).select(
            "a",
            "b",
            (col("a_n_shingles") + col("b_n_shingles")).alias("sizes"),
            F.size(array_intersect("a_shared", "b_shared"))
            .cast("long")
            .alias("overlap"),
        )
        overlap = col("overlap")
        size_sum = col("sizes")
        return overlaps.filter(
            _meets_threshold(overlap, size_sum, self.threshold)
        ).select("a", "b", (overlap / (size_sum - overlap)).alias("similarity"))

    def _with(self, pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the given profile columns onto both sides of each pair.

        ``b`` may be a hot key, so it is joined last, when the rows are wide.
        """
        for side in ("a", "b"):
            sets = self.profiles.filter(col("set_key").isNotNull()).select(
                "row_id", *columns
            )
            pairs = lookup_join(
                pairs, sets.toDF(side, *(f"{side}_{name}" for name in columns)), [side]
            )
        return pairs

    def _within_reach(self, left_prefix: str, right_prefix: str) -> Column:
        """Positional filter: check if two sets can match, were this their first common token."""
        max_overlap = least(f"{left_prefix}rest", f"{right_prefix}rest")
        return _meets_threshold(
            max_overlap,
            col(f"{left_prefix}size") + col(f"{right_prefix}size"),
            self.threshold,
        )

    def _sketches_agree(self) -> Column:
        """Bitmap filter: check if two sets can match, given their sketches.

        Each bit in which the sketches differ implies a shingle that is in only one of the sets.
        """
        hamming_sql = " + ".join(
            f"bit_count(a_sketch.{word} ^ b_sketch.{word})" for word in _SKETCH_COLUMNS
        )
        max_overlap = expr(f"(a_n_shared + b_n_shared - ({hamming_sql})) div 2")
        return _meets_threshold(
            max_overlap, col("a_size") + col("b_size"), self.threshold
        )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check ``overlap / (size_sum - overlap) >= threshold`` using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _filter_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the prefix postings, dropping those that cannot produce a match.

    A posting is kept if another set has the same token and enough shingles remain to match the
    smallest set in the posting list.
    """
    size = col("n_shingles")
    min_overlap = ceil(size * threshold.numerator / threshold.denominator)
    postings = sets.select(
        "node",
        size.alias("size"),
        (min_overlap + F.size("prefix_0") - 1).alias("n_shared"),
        posexplode("prefix_0").alias("place", "token"),
    ).select("token", "node", "size", (col("n_shared") - col("place")).alias("rest"))
    # The central set has the smallest fraction of shingles rarer than the token. The node hash
    # breaks ties consistently across posting lists.
    centrality = col("rest") / col("size") + F.hash("node") / 2.0**56
    token_stats = (
        postings.groupBy("token")
        .agg(
            count("*").alias("n_sets"),
            F.min("size").alias("smallest"),
            *(
                max_by(c, centrality).alias(f"centre_{c}")
                for c in ("node", "size", "rest")
            ),
        )
        .filter(col("n_sets") > 1)
    )
    return (
        lookup_join(postings, token_stats, ["token"])
        .filter(_meets_threshold(col("rest"), col("size") + col("smallest"), threshold))
        .drop("n_sets", "smallest")
    )


def _with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An unlinked node is its own component."""
    singleton_component = struct(lit(-1).alias("pass_no"), col("node").alias("label"))
    labelled = lookup_join(df, components, ["node"], "left")
    return labelled.withColumn("component", coalesce("component", singleton_component))


def _with_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, weighting links by node row counts to avoid pairing up exact duplicates."""
    node_sizes = members.groupBy("node").agg(count("*").alias("n_rows"))
    symmetric_links = links.union(links.select("b", "a")).toDF("node", "other")
    neighbour_sizes = lookup_join(
        symmetric_links, node_sizes.withColumnRenamed("node", "other"), ["other"]
    ).drop("other")
    link_counts = (
        neighbour_sizes.unionByName(node_sizes)
        .groupBy("node")
        .agg((F.sum("n_rows") - 1).alias("n_links"))
    )
    return lookup_join(members, link_counts, ["node"])


def _build_shingle_sets(texts: Texts, width: int):
    texts = texts.lower()
    words = texts.words()
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = hash_windows(
        texts.hashes(words.starts, words.ends),
        concat_ranges(words.bounds[:-1], counts),
        np.repeat(np.minimum(n_words, width), counts),
    )
    bounds = lengths_to_bounds(counts)
    sort_segments(shingles, bounds)
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    shingles = shingles[is_first[:-1]]
    return shingles[:, None], (shingles, segment_sums(is_first[:-1], bounds))


def _build_set_profiles(
    block: Block, found: tuple, counts: np.ndarray, threshold: Fraction, n_orders: int
) -> Mapping:
    """Build each set's profile, omitting corpus-unique shingles (first in every ordering)."""
    shingles, sizes = found
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = segment_sums(counts > 1, lengths_to_bounds(sizes))
    linkable = (sizes > 0) & (n_shared >= min_overlap)
    keep_mask = (counts > 1) & np.repeat(linkable, sizes)
    shingles = shingles[keep_mask]
    log_counts = np.log2(counts[keep_mask])
    bounds = lengths_to_bounds(n_shared * linkable)
    profiles = {
        "block": block.rows["block"],
        "n_shingles": sizes,
        "set_key": _compute_set_digests(
            shingles, bounds, n_shared == sizes, block.rows["row_id"].to_pylist()
        ),
        "shared": pa.ListArray.from_arrays(bounds, shingles.view(np.int64)),
        "n_shared": n_shared,
        "sketch": _build_bitmap_sketches(shingles, np.diff(bounds)),
    }
    prefix_lengths = (n_shared - min_overlap + 1) * linkable
    for order in range(n_orders):
        freq_buckets = (log_counts * 2 / (1 + order) ** 2).astype(np.uint64)
        tokens = (freq_buckets << 57) | (mix64(shingles + order) >> 7)
        sort_segments(tokens, bounds)
        # Later orderings only filter candidates, so 32 bits per token are enough.
        dtype = np.int32 if order else np.int64
        prefixes = tokens[concat_ranges(bounds[:-1], prefix_lengths)].astype(dtype)
        profiles[f"prefix_{order}"] = pa.ListArray.from_arrays(
            lengths_to_bounds(prefix_lengths), prefixes
        )
    return profiles


def _build_bitmap_sketches(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap for each non-empty set, in which each shingle toggles one bit."""
    words = np.zeros((len(_SKETCH_COLUMNS), len(sizes)), np.int64)
    indices = (shingles >> 6) % len(words), np.repeat(np.arange(len(sizes)), sizes)
    np.bitwise_xor.at(words.view(np.uint64), indices, np.uint64(1) << (shingles & 63))
    return pa.StructArray.from_arrays(
        list(words), _SKETCH_COLUMNS, mask=pa.array(sizes == 0)
    )


def _compute_set_digests(
    shingles: np.ndarray, bounds: np.ndarray, whole: np.ndarray, row_ids: list[int]
) -> pa.Array:
    """Compute a deduplication key that is equal for identical sets.

    A set with a corpus-unique shingle cannot equal any other, so it is keyed by its row id.
    """
    keys = [None] * len(row_ids)
    for row in np.flatnonzero(np.diff(bounds)).tolist():
        row_shingles = shingles[bounds[row] : bounds[row + 1]]
        keys[row] = (
            xxhash.xxh3_128_digest(row_shingles)
            if whole[row]
            else row_ids[row].to_bytes(8, "big")
        )
    return pa.array(keys, pa.binary())
