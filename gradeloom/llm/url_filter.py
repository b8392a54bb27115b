"""Classify URLs with hand-written rules, falling back to a learned tree of path templates.

Content-based labels require the page itself. The tree generalizes those labels into URL-level
verdicts, which also apply to unlabelled pages and later crawls.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from gradeloom.llm import quality
from gradeloom.llm.path_templates import TemplateTree, TreeSettings
from gradeloom.llm.tables import OperatorInput, column_named

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for ``host`` and its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


def learn_templates(
    pages: DataFrame,
    bad: Column,
    settings: TreeSettings = TreeSettings(),
    url_col: str = "url",
) -> TemplateTree:
    """Fit a template tree on all ``pages``. ``bad`` is the label, null for unlabelled pages."""
    url_columns = [
        column.alias(name) for name, column in _parse_url(column_named(url_col)).items()
    ]
    return TemplateTree.fit(pages.select(*url_columns, bad.alias("bad")), settings)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    max_bad_purity: float = 0.6,
    url_col: str = "url",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each row the verdict of its longest matching rule, falling back to its template.

    Among rules of equal length, a blocking rule takes precedence. A template blocks if its smoothed
    fraction of bad pages exceeds ``max_bad_purity``. URLs that match no rule or template are
    allowed. Duplicate rows get the same verdict, long URLs are not truncated, and empty input
    returns no rows.

    Returns:
        One row per input row: the passthrough columns, ``host`` (after the first ``://`` up to
        ``/``, ``?`` or ``#``, with ASCII letters lowercased), ``path`` (from there up to ``?`` or
        ``#``), ``rule``, ``verdict``, ``template`` and ``bad_purity``. Host and path are empty if
        the URL is null or has no ``://``.
    """
    source = OperatorInput(
        pages, carry, ["host", "path", "rule", "verdict", "template", "bad_purity"]
    )
    template_verdict = when(col("bad_purity") > max_bad_purity, BLOCK).otherwise(ALLOW)
    matched_rule = _best_matching_rule(rules)
    verdict_columns = {
        "rule": matched_rule["rule"],
        "verdict": coalesce(matched_rule["verdict"], template_verdict),
    }
    return source.result(
        tree.match(source.select(**_parse_url(source[url_col]))).withColumns(
            verdict_columns
        )
    )


def label_by_quality(
    pages: DataFrame,
    policy: quality.Policy = quality.STANDARD,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's ``url`` and a ``bad`` label, true if ``policy`` rejects its visible text.

    The visible text is the whole page with tags, scripts, styles and comments stripped. Null pages
    get a null label.
    """
    html = column_named(html_col).cast("string")
    visible_text_df = pages.select(
        column_named(url_col).alias("url"),
        html.isNotNull().alias("has_page"),
        regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
    )
    quality_df = quality.build_quality_ledger(
        visible_text_df, carry=["url", "has_page"]
    )
    return quality_df.select("url", when(col("has_page"), ~policy.keeps()).alias("bad"))


def _parse_url(url: Column) -> dict[str, Column]:
    url = coalesce(url.cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    return {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dot_prefixed_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(str(r)), r.verdict == ALLOW, str(r))
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
