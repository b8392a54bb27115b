"""Quality filters backed by a ledger: a table of per-document metrics and a failed-rule bitmask.

Scanning the text is the expensive part, so it is done once. With the ledger stored, a policy is a
bitmask, and the impact of a rule or policy change is derived from counts per ``failed_bits`` value.
Everything here uses built-in Spark functions; no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from gradeloom.llm.tables import OperatorInput, materialize
from gradeloom.llm.texts import WHITESPACE_PATTERN

# The failure condition of each rule, as a SQL predicate over the metrics. A rule's index is its bit
# position, so stored ledgers stay valid as long as rules are only appended.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}
MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}
_NON_WHITESPACE = WHITESPACE_PATTERN.replace("[", "[^")


@dataclass(frozen=True)
class Policy:
    """A named set of rules. It rejects a document that fails any of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(_RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return col("failed_bits").bitwiseAND(self.mask) == 0


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (*BASE.rules, "many_symbols", "mostly_capitals", "few_letters", "odd_word_length"),
)
STRICT = Policy(
    "strict-1",
    (
        *STANDARD.rules,
        "repeated_lines",
        "mostly_bullets",
        "trailing_off",
        "too_many_words",
    ),
)


def build_quality_ledger(
    docs: DataFrame, text_col: str = "text", carry: Sequence[str] | None = None
) -> DataFrame:
    """Compute the metrics of each document, evaluate all ``RULES`` and materialize the result.

    Rows are evaluated independently, so duplicates get the same entry. A null or blank text has
    all-zero metrics and fails only ``too_few_words``. Write the result out to reuse it across runs.
    Texts are never truncated, and each takes about 60 times its size in executor heap, so 3 GB
    handles texts of about 20 MB. Empty input gives an empty ledger.

    Returns:
        Per input row: the ``carry`` columns, the ``MEASUREMENTS`` and ``failed_bits``. Lines are
        split on line feeds, and blank lines are ignored. ``n_dup_lines`` counts lines equal to an
        earlier one, and ``n_repeat_words`` counts words in a trigram that repeats within the text.
    """
    source = OperatorInput(docs, carry, [*MEASUREMENTS, "failed_bits"])
    return source.result(materialize(_build_ledger_entries(source, text_col)))


def drop_rejected(
    docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``policy``, with exactly the columns of ``docs``."""
    source = OperatorInput(docs, None, ())
    # The explode blocks predicate pushdown, which would copy all metric expressions into the filter.
    failed_bits = explode(array("failed_bits")).alias("failed_bits")
    evaluated_df = _build_ledger_entries(source, text_col).select(
        *source.carried, failed_bits
    )
    return source.result(evaluated_df.filter(policy.keeps()))


def failed_rules() -> Column:
    """Return an array column with the names of the rules that a ledger row fails."""
    failed_bits = col("failed_bits")
    names = [
        when(failed_bits.bitwiseAND(bit) != 0, name) for name, bit in _RULE_BITS.items()
    ]
    return array_compact(array(*names))


def compute_rule_ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Compute each rule's marginal effect on ``policy``. An empty ledger gives no rows.

    Returns:
        Per ``rule``: ``in_policy``, ``n_failed``, and ``n_docs_changed`` and ``n_words_changed``:
        how much would be recovered by removing the rule from the policy, or dropped by adding it.
    """
    rules = [
        struct(lit(n).alias("rule"), lit(b).alias("bit")) for n, b in _RULE_BITS.items()
    ]
    failed_bits = col("failed_bits")
    bit = col("bit")
    is_sole_failure = failed_bits.bitwiseAND(bit.bitwiseOR(policy.mask)) == bit
    return (
        _aggregate_by_failed_bits(ledger)
        .select("*", inline(array(*rules)))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            _sum_if(failed_bits.bitwiseAND(bit) != 0, "n_docs").alias("n_failed"),
            _sum_if(is_sole_failure, "n_docs").alias("n_docs_changed"),
            _sum_if(is_sole_failure, "n_words").alias("n_words_changed"),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Return ``n_docs`` and ``n_words`` grouped by ``kept_before`` and ``kept_after``."""
    return (
        _aggregate_by_failed_bits(ledger)
        .groupBy(old.keeps().alias("kept_before"), new.keeps().alias("kept_after"))
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def _aggregate_by_failed_bits(ledger: DataFrame) -> DataFrame:
    totals = [F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")]
    return ledger.groupBy("failed_bits").agg(*totals)


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))


def _build_ledger_entries(source: OperatorInput, text_col: str) -> DataFrame:
    rule_flags = [
        when(expr(RULES[name]), bit).otherwise(0) for name, bit in _RULE_BITS.items()
    ]
    metrics_df = (
        source.select(text=coalesce(source[text_col].cast("string"), lit("")))
        .withColumn("words", array_remove(split("text", f"{WHITESPACE_PATTERN}+"), ""))
        .withColumn("triples", _sorted_trigrams(col("words")))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(_NON_WHITESPACE)),
        )
        .select(
            *source.carried,
            *(v.cast("long").alias(n) for n, v in _measurement_columns().items()),
        )
    )
    return metrics_df.withColumn("failed_bits", sum(rule_flags).cast("long"))


def _measurement_columns() -> Mapping[str, Column]:
    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    def count_lines(predicate) -> Column:
        return size(
            F.filter("lines", lambda line: predicate(btrim(line, lit(" \t\r"))))
        )

    word_chars = length(concat_ws("", "words"))
    return {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("triples")),
        "n_letters": word_chars
        - count_matches(_NON_WHITESPACE.replace("]", r"\p{L}\p{M}]")),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_lines": size("lines"),
        "n_bullet_lines": count_lines(
            lambda line: substring(line, 1, 2).isin("- ", "* ", "• ")
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    }


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams (fields 0-2) and positions (field 3), sorted so duplicates are adjacent."""
    count = greatest(size(words) - 2, lit(0))
    positions = F.slice(sequence(lit(0), count), 1, count)
    return sort_array(
        arrays_zip(*(F.slice(words, start, count) for start in (1, 2, 3)), positions)
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def get_repeated_positions(left: Column, right: Column) -> Column:
        is_duplicate = reduce(and_, (left[field] == right[field] for field in "210"))
        return when(
            is_duplicate,
            array(*(trigram["3"] + n for trigram in (left, right) for n in range(3))),
        )

    positions = zip_with(
        trigrams, F.slice(trigrams, 2, size(trigrams)), get_repeated_positions
    )
    return size(array_distinct(flatten(array_compact(positions))))
