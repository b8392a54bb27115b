"""Per-host trees of URL path templates, fitted on labelled URLs to predict which pages are bad.

Paths are split into segments. Numbers, long identifiers and segments with too few URLs are replaced
by wildcards. The trees are then built level by level: sibling branches whose bad-page rates do not
differ significantly are merged, so that their subtrees pool their counts. Each path maps to a
template, whose bad-page rate is smoothed towards the rate of its host.

Every step runs on counts per distinct host and normalised path, so a large host is not a hot key.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    lit,
    regexp_replace,
    size,
    split,
    sqrt,
    try_divide,
    when,
)

from gradeloom.llm.tables import materialize
from gradeloom.operators.skew import lookup_join

ANY_SEGMENT = "*"

# Variable parts of a path, and the wildcards that replace them.
_WILDCARDS = {
    r"(?<!\p{Alnum})(?:\p{XDigit}{8}(?:-\p{XDigit}{4}){4}\p{XDigit}{8}|\p{XDigit}{16,})": "{id}",
    "[0-9]+": "{n}",
}
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_BRANCH_KEY = ("host", "template", "segment")
_RATE_BANDS = 5


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting a ``TemplateTree``.

    Attributes:
        min_urls: the minimum number of URLs for a segment to get its own branch.
        z_score: the standard errors by which a branch must differ from its siblings to stay
            separate.
        prior_weight: the weight of the prior (the host or global bad-page rate), as a pseudo-count
            of labels.
        max_depth: the maximum number of levels. The rest of a longer path is its last segment.
    """

    min_urls: int = 5
    z_score: float = 3.0
    prior_weight: float = 4.0
    max_depth: int = 6


@dataclass(frozen=True)
class TemplateTree:
    """The fitted path template trees of all hosts.

    Attributes:
        levels: one edge table per depth, mapping ``host``, ``template`` and ``segment`` to a
            ``child`` template.
        templates: one row per ``host`` and final ``template``, with ``n_urls``, ``n_labelled``,
            ``n_bad`` and ``bad_purity``, the smoothed bad-page rate.
    """

    levels: Sequence[DataFrame]
    templates: DataFrame
    settings: TreeSettings

    @classmethod
    def fit(
        cls, urls: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "TemplateTree":
        """Fit the trees on all rows of ``host``, ``path`` and ``bad`` (null if unlabelled)."""
        path_counts = materialize(
            urls.groupBy("host", _split_path(col("path"), settings).alias("segments"))
            .agg(
                count("*").alias("n_urls"),
                count("bad").alias("n_labelled"),
                count_if("bad").alias("n_bad"),
            )
            .withColumn("template", lit(""))
        )
        depth, n_labelled, n_bad = path_counts.agg(
            F.max(size("segments")), F.sum("n_labelled"), F.sum("n_bad")
        ).first()
        levels = []
        for level in range(depth or 0):
            levels.append(
                materialize(
                    _merge_branches(
                        _count_branches(path_counts, level, settings), settings
                    )
                )
            )
            path_counts = materialize(_descend(path_counts, level, levels[-1]))
        global_rate = n_bad / n_labelled if n_labelled else 0.0
        return cls(
            levels,
            materialize(_with_purity(path_counts, global_rate, settings)),
            settings,
        )

    def save(self, folder: str) -> None:
        """Write the trees to a new folder. Unsaved trees last only for the Spark application."""
        self.templates.write.parquet(f"{folder}/templates")
        for level, edges in enumerate(self.levels):
            edges.write.parquet(f"{folder}/level-{level}")
        metadata = [{**asdict(self.settings), "depth": len(self.levels)}]
        self.templates.sparkSession.createDataFrame(metadata).write.parquet(
            f"{folder}/outline"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TemplateTree":
        """Load trees written by ``save``, for example to score a later crawl."""
        metadata = spark.read.parquet(f"{folder}/outline").first().asDict()
        levels = [
            spark.read.parquet(f"{folder}/level-{level}")
            for level in range(metadata.pop("depth"))
        ]
        return cls(
            levels, spark.read.parquet(f"{folder}/templates"), TreeSettings(**metadata)
        )

    def match(self, urls: DataFrame) -> DataFrame:
        """Add ``template`` and ``bad_purity`` by ``host`` and ``path``; both are null if unmatched."""
        urls = urls.withColumn("segments", _split_path(col("path"), self.settings))
        paths = (
            urls.select("host", "segments").distinct().withColumn("template", lit(""))
        )
        paths = paths.filter(size("segments") <= len(self.levels))
        for level, edges in enumerate(self.levels):
            paths = _descend(paths, level, edges)
        purities = self.templates.select("host", "template", "bad_purity")
        matched = lookup_join(paths, purities, ["host", "template"])
        return lookup_join(urls, matched, ["host", "segments"], "left").drop("segments")


def _split_path(path: Column, settings: TreeSettings) -> Column:
    for pattern, wildcard in _WILDCARDS.items():
        path = regexp_replace(path, pattern, wildcard)
    return split(btrim(path, lit("/")), "/+", settings.max_depth)


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(f"{prefix}{name}") for name in _COUNT_COLUMNS]


def _count_branches(
    path_counts: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Aggregate counts by template and next segment, grouping rare segments under the wildcard."""
    segment = when(col("n_urls") >= settings.min_urls, col("segment")).otherwise(
        ANY_SEGMENT
    )
    return materialize(
        path_counts.filter(size("segments") > level)
        .groupBy("host", "template", get("segments", level).alias("segment"))
        .agg(*_sum_counts())
        .groupBy("host", "template", segment.alias("segment"))
        .agg(*_sum_counts())
    )


def _merge_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign each branch a ``child`` template, which merged branches share.

    Branches that do not differ significantly from their siblings are merged, as are outliers whose
    bad-page rates fall in the same bucket. ``{de+3}`` denotes ``de`` merged with three others.
    """
    parent_key = ["host", "template"]
    with_totals = lookup_join(
        branches, branches.groupBy(*parent_key).agg(*_sum_counts("all_")), parent_key
    )
    pooled_rate = try_divide("all_n_bad", "all_n_labelled")
    n_labelled = col("n_labelled")
    deviation = F.abs(col("n_bad") - pooled_rate * n_labelled)
    is_outlier = deviation > settings.z_score * sqrt(
        n_labelled * pooled_rate * (1 - pooled_rate)
    )
    rate_bucket = floor(_RATE_BANDS * _smoothed_bad_rate("", pooled_rate, settings))
    bucketed = with_totals.select(
        *_BRANCH_KEY, when(is_outlier, rate_bucket).otherwise(-1).alias("kind")
    )
    child_name = when(count("*") == 1, F.min("segment")).otherwise(
        format_string("{%s+%d}", F.min("segment"), count("*") - 1)
    )
    child_names = bucketed.groupBy(*parent_key, "kind").agg(child_name.alias("name"))
    return lookup_join(bucketed, child_names, [*parent_key, "kind"]).select(
        *_BRANCH_KEY, concat_ws("/", "template", "name").alias("child")
    )


def _descend(paths: DataFrame, level: int, edges: DataFrame) -> DataFrame:
    """Move each path down one level by its segment, falling back to the wildcard and then null."""
    with_segment = paths.withColumn("segment", get("segments", level))
    wildcard_edges = edges.filter(col("segment") == ANY_SEGMENT).select(
        "host", "template", col("child").alias("any_child")
    )
    joined = lookup_join(
        lookup_join(with_segment, edges, _BRANCH_KEY, "left"),
        wildcard_edges,
        _BRANCH_KEY[:2],
        "left",
    )
    next_template = when(col("segment").isNull(), col("template")).otherwise(
        coalesce("child", "any_child")
    )
    return joined.withColumn("template", next_template).select(*paths.columns)


def _with_purity(
    path_counts: DataFrame, global_rate: float, settings: TreeSettings
) -> DataFrame:
    templates = path_counts.groupBy("host", "template").agg(*_sum_counts())
    hosts = path_counts.groupBy("host").agg(*_sum_counts("host_"))
    purity = _smoothed_bad_rate(
        "", _smoothed_bad_rate("host_", lit(global_rate), settings), settings
    )
    return lookup_join(templates, hosts, ["host"]).select(
        *templates.columns, purity.alias("bad_purity")
    )


def _smoothed_bad_rate(prefix: str, prior: Column, settings: TreeSettings) -> Column:
    n_bad = col(f"{prefix}n_bad")
    n_labelled = col(f"{prefix}n_labelled")
    return try_divide(
        n_bad + settings.prior_weight * prior, n_labelled + settings.prior_weight
    )
