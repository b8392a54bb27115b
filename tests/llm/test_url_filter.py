"""Tests for URL filtering. All URLs and pages are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from gradeloom.llm.path_templates import TemplateTree, TreeSettings
from gradeloom.llm.queries import URL_RULES
from gradeloom.llm.url_filter import classify_urls, label_by_quality, learn_templates
from tests.llm.corpora import random_text

# Probability that a page is labelled bad, by site section.
SECTION_PROBABILITIES = {"news": 0.03, "sport": 0.03, "ads": 0.97, "promo": 0.97}


def site(rng, n_pages):
    for _ in range(n_pages):
        section = rng.choice(list(SECTION_PROBABILITIES))
        slug = "".join(rng.choices("ghijklmnop", k=9))
        url = f"https://site.example.org/{section}/{rng.randrange(10**6)}/{slug}"
        yield url, rng.random() < SECTION_PROBABILITIES[section]


@pytest.fixture(scope="module")
def tree(spark):
    rng = random.Random(0)
    rows = [
        (url, is_bad if n % 2 else None)
        for n, (url, is_bad) in enumerate(site(rng, 1200))
    ]
    rows += [("https://site.example.org/about", n == 0 or None) for n in range(9)]
    rows += [
        (f"http://junk.example.org/{rng.getrandbits(128):032x}", True)
        for _ in range(12)
    ]
    rows += [(None, None), ("http://deep.example.org" + "/a" * 5000, False)]
    return learn_templates(
        spark.createDataFrame(rows, "url string, bad boolean"), col("bad")
    )


def test_variable_segments_become_wildcards_and_similar_branches_merge(tree):
    templates = {
        (row.host, row.template): row.bad_purity for row in tree.templates.collect()
    }
    assert templates["site.example.org", "/{ads+1}/{n}/*"] > 0.9
    assert templates["site.example.org", "/{news+1}/{n}/*"] < 0.1
    assert templates["junk.example.org", "/{id}"] > 0.9
    # Smoothing keeps a template with a single bad label close to its host's prior.
    assert templates["site.example.org", "/about"] < 0.65


def test_classifies_held_out_urls_by_template(spark, tree):
    pages_df = spark.createDataFrame(
        site(random.Random(1), 400), "url string, bad boolean"
    )
    rows = classify_urls(pages_df, tree).collect()
    assert len(rows) == 400
    assert sum((row.verdict == "block") == row.bad for row in rows) >= 0.94 * len(rows)


def test_save_and_load_preserves_classification(spark, tree, tmp_path):
    tree.save(str(tmp_path))
    loaded = TemplateTree.load(spark, str(tmp_path))
    pages_df = spark.createDataFrame(
        site(random.Random(2), 50), "url string, bad boolean"
    )
    assert loaded.settings == tree.settings
    assert sorted(classify_urls(pages_df, loaded).collect()) == sorted(
        classify_urls(pages_df, tree).collect()
    )


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark, tree):
    long_path = "/a" * 100_000
    expected = [
        ("http://x.com/a?b#c", "x.com", "/a", "com/", "allow"),
        (
            "http://M.Example.COM/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("a://net/fr/x://y\n", "net", "/fr/x://y\n", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("http://x.com?u=/a", "x.com", "", None, "allow"),
        (
            f"http://junk.example.org/{'f' * 20}",
            "junk.example.org",
            "/" + "f" * 20,
            None,
            "block",
        ),
        (
            f"http://deep.example.org{long_path}",
            "deep.example.org",
            long_path,
            None,
            "allow",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(n, row[0], "old") for n, row in enumerate(expected)]
    pages_df = spark.createDataFrame(rows, "segments int, url string, host string")
    classified_rows = sorted(classify_urls(pages_df, tree, URL_RULES).collect())
    assert [tuple(row)[1:6] for row in classified_rows] == expected


def test_labels_pages_by_visible_text_quality(spark):
    text = random_text(random.Random(3), 80)
    expected_labels = {
        f'<script>a = "</p>{"$" * 99}"</script><!-- {"# " * 99} --><a href="#">{text}</a>': False,
        f"<p>{text.replace(' ', '$$$ ')}</p>": True,
        f"<p>{'buy it now ' * 30}</p>": True,
        f"<style>{text}</style><p>Too short.</p>": True,
        "": True,
        None: None,
    }
    pages_df = spark.createDataFrame(
        [(html, html) for html in expected_labels], "url string, html string"
    )
    assert dict(label_by_quality(pages_df).collect()) == expected_labels


def reference_templates(rows, settings):
    """Build each host's template tree recursively from its (path segments, label) pairs."""

    def concat_by_key(pairs):
        groups = defaultdict(list)
        for key, values in pairs:
            groups[key] += values
        return groups

    def count_labels(pages):
        return sum(is_bad is True for _, is_bad in pages), sum(
            is_bad is not None for _, is_bad in pages
        )

    def smoothed_bad_rate(pages, prior):
        n_bad, n_labelled = count_labels(pages)
        return (n_bad + settings.prior_weight * prior) / (
            n_labelled + settings.prior_weight
        )

    def build_subtree(template, pages):
        if terminal_pages := [page for page in pages if not page[0]]:
            yield template, terminal_pages
        children = concat_by_key(
            (path[0], [(path[1:], is_bad)]) for path, is_bad in pages if path
        )
        rare_segments = {
            name
            for name, child_pages in children.items()
            if len(child_pages) < settings.min_urls
        }
        children = concat_by_key(
            ("*" if name in rare_segments else name, child_pages)
            for name, child_pages in children.items()
        )
        total_bad, total_labelled = count_labels(sum(children.values(), []))
        pooled_rate = total_bad / max(1, total_labelled)

        def get_merge_key(child_pages):
            n_bad, n = count_labels(child_pages)
            std_dev = math.sqrt(n * pooled_rate * (1 - pooled_rate))
            is_significant = abs(n_bad - pooled_rate * n) > settings.z_score * std_dev
            return (
                math.floor(5 * smoothed_bad_rate(child_pages, pooled_rate))
                if is_significant
                else -1
            )

        for names in concat_by_key(
            (get_merge_key(child_pages), [name])
            for name, child_pages in children.items()
        ).values():
            name = f"{{{min(names)}+{len(names) - 1}}}" if names[1:] else names[0]
            yield from build_subtree(
                f"{template}/{name}",
                [page for segment in names for page in children[segment]],
            )

    pages_by_host = concat_by_key(
        (h, [(re.sub("[0-9]+", "{n}", p).split("/"), is_bad)]) for h, p, is_bad in rows
    )
    n_bad, n_labelled = count_labels(sum(pages_by_host.values(), []))
    return {
        (host, template): smoothed_bad_rate(
            template_pages, smoothed_bad_rate(pages, n_bad / n_labelled)
        )
        for host, pages in pages_by_host.items()
        for template, template_pages in build_subtree("", pages)
    }


def test_templates_match_recursive_reference(spark):
    rng, rows = random.Random(4), []
    for _ in range(4_000):
        names = [
            *SECTION_PROBABILITIES,
            *SECTION_PROBABILITIES,
            f"p{rng.randrange(99)}",
            "".join(rng.choices("ghijk", k=4)),
        ]
        path = rng.choices(names, k=rng.randint(1, 3))
        is_bad = rng.random() < sum(
            SECTION_PROBABILITIES.get(name, 0.4) for name in path
        ) / len(path)
        rows.append(
            (
                rng.choice("aaaaaabbc"),
                "/".join(path),
                rng.choice([is_bad, is_bad, None]),
            )
        )
    urls = [(f"http://{host}/{path}", is_bad) for host, path, is_bad in rows]
    tree = learn_templates(
        spark.createDataFrame(urls, "url string, bad boolean"), col("bad")
    )
    actual = {
        (row.host, row.template): row.bad_purity for row in tree.templates.collect()
    }
    assert len(actual) > 30 and actual == pytest.approx(
        reference_templates(rows, TreeSettings())
    )


def test_empty_tree_allows_all_urls(spark):
    empty_df = spark.createDataFrame([], "url string, bad boolean")
    empty_tree = learn_templates(empty_df, col("bad"))
    assert classify_urls(empty_df, empty_tree).collect() == []
    page_df = spark.createDataFrame([("http://a.example/x",)], "url string")
    assert [row.verdict for row in classify_urls(page_df, empty_tree).collect()] == [
        "allow"
    ]
