import random
from collections import Counter

import pytest

from gradeloom.llm import quality
from gradeloom.llm.quality import BASE, STANDARD, STRICT
from tests.llm.corpora import (
    collect_in_input_order,
    mixed_corpus,
    random_text,
    table,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
        "n_letters": sum(character.isalpha() for character in text or ""),
        "n_capitals": sum(character.isupper() for character in text or ""),
        "n_lines": len(lines),
    }


@pytest.fixture(scope="module")
def ledger(spark):
    clean_text = random_text(random.Random(0), 100)
    texts = [
        clean_text,
        None,
        clean_text.replace(" ", "# "),
        clean_text.upper(),
        clean_text.upper().replace(" ", "# "),
        f"{clean_text} {clean_text}",
        "- " + clean_text.replace(" ", "\n- ", 5),
    ]
    return quality.build_quality_ledger(
        table(spark, enumerate(texts)), carry=["doc_id"]
    )


def test_metrics_match_reference_implementation(spark):
    repetitive_texts = ["a b\n\n \n \na b\na b\r\nx a b a\n", "a a a a", "a a a"]
    rows = [*mixed_corpus(), *enumerate(repetitive_texts)]
    for row in collect_in_input_order(
        quality.build_quality_ledger(table(spark, rows)), len(rows)
    ):
        assert row.items() >= reference_quality_metrics(row["text"]).items()


def test_policies_evaluate_stored_rule_bitmask(ledger):
    keep_conditions = [policy.keeps() for policy in (BASE, STANDARD, STRICT)]
    rows = (
        ledger.orderBy("doc_id")
        .select(quality.failed_rules(), *keep_conditions)
        .collect()
    )
    assert list(map(tuple, rows)) == [
        ([], True, True, True),
        (["too_few_words"], False, False, False),
        (["many_symbols"], True, False, False),
        (["mostly_capitals"], True, False, False),
        (["many_symbols", "mostly_capitals"], True, False, False),
        (["repeated_phrases"], False, False, False),
        (["mostly_bullets"], True, True, False),
    ]


def test_ablation_counts_marginal_effect_of_each_rule(ledger):
    ablations = {
        row.rule: tuple(row)[1:]
        for row in quality.compute_rule_ablations(ledger, STANDARD).collect()
    }
    assert ablations.keys() == quality.RULES.keys()
    assert ablations["many_symbols"] == (True, 2, 1, 100)
    assert ablations["repeated_phrases"] == (True, 1, 1, 200)
    assert ablations["mostly_bullets"] == (False, 1, 1, 106)
    assert ablations["too_many_words"] == (False, 0, 0, 0)


def test_compares_policies_without_text_column(ledger):
    rows = quality.compare_policies(ledger, BASE, STANDARD).collect()
    assert sorted(map(tuple, rows)) == [
        (False, False, 2, 200),
        (True, False, 3, 300),
        (True, True, 2, 206),
    ]


def test_standard_policy_agrees_with_labels(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    filtered_df = quality.build_quality_ledger(labelled_df, carry=["quality"]).where(
        BASE.keeps()
    )
    confusion_matrix = Counter(
        map(tuple, filtered_df.select("quality", STANDARD.keeps()).collect())
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(
    no_documents, capsys
):
    quality.drop_rejected(no_documents).explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_empty_input_returns_no_rows(no_documents):
    ledger = quality.build_quality_ledger(no_documents)
    assert ledger.collect() == quality.compute_rule_ablations(ledger).collect() == []
