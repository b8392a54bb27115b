"""Tests for HTML main text extraction. All pages, including adverts and comments, are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.llm.block_features import PageLayout
from gradeloom.llm.chain_crf import Chain, CrfTrainer, loss_and_gradients, viterbi
from gradeloom.llm.html_extraction import (
    BlockModel,
    extract_main_text,
    label_by_markup,
    train_block_model,
)
from gradeloom.llm.page_blocks import parse_page
from tests.llm.corpora import (
    collect_in_input_order,
    edge_case_texts,
    random_text,
    table,
)

LABELLED_SCHEMA = "html string, text string"


def generate_page(rng) -> tuple[str, str]:
    """Return the HTML and main text of a page laid out in divs with non-semantic class names."""

    def wrap_in_div(content):
        return f'<div class="x{rng.randrange(999)}">{content}</div>'

    def to_paragraphs(texts):
        return "".join(f"<p>{text}</p>" for text in texts)

    def random_sentences(max_count):
        return [
            f"{random_text(rng, rng.randint(3, 60))}."
            for _ in range(rng.randint(1, max_count))
        ]

    title = random_text(rng, 5)
    body = random_sentences(7)
    menu = wrap_in_div(
        "".join(f'<li><a href="/">{random_text(rng, 1)}</a>' for _ in range(5))
    )
    replies = (
        f'<div class="r"><b>{random_text(rng, 1)}</b><p>{text}</p></div>'
        for text in random_sentences(5)
    )
    footers = [
        wrap_in_div("".join(replies)),
        wrap_in_div(to_paragraphs(random_sentences(2))),
        menu,
    ]
    article = wrap_in_div(f"<h1>{title}</h1>{to_paragraphs(body)}")
    html = (
        menu
        + wrap_in_div(random_sentences(1)[0])
        + article
        + "".join(rng.sample(footers, rng.randint(0, 3)))
    )
    return f"<title>{title}</title>{html}", "\n\n".join([title, *body])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    pages = [
        *(generate_page(rng) for _ in range(250)),
        (None, "text"),
        ("<p>unlabelled</p>", None),
    ]
    return train_block_model(
        spark.createDataFrame(pages, LABELLED_SCHEMA), 200, CrfTrainer(steps=150)
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (None, []),
        ("\N{BOM} plain \n text ", ["plain text"]),
        (
            "<P>1<p><b>t<i>w</i>o<br>lines<br> <br>3</div></p>4",
            ["1", "two lines", "3", "4"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d<hr>e</div>", ["a", "b", "c", "d", "e"]),
        (
            '<script>x = "</p><p>no";</SCRIPT >yes<style>p {}</style><!-- <p>no -->!',
            ["yes!"],
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp;&xyz;</p><p>&nbsp;",
            ["<b> &amp; éé &xyz;"],
        ),
        ("<a title='1 > 0' href=x>link</a> 1 < 2 <3", ["link 1 < 2 <3"]),
        (
            "<!DOCTYPE html><title>no</title><textarea><p>no</textarea><![if x]>yes",
            ["yes"],
        ),
        ('<p>cut off <a href="x', ["cut off"]),
        ("<p>open<!-- never closed <p>no", ["open"]),
        ("<b><p>bold</b> plain</p>", ["bold plain"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="endless numbers"
        ),
    ],
)
def test_parses_malformed_html_into_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [
                f"<{slash}{tag}>"
                for tag in "p div li td h1 b my-box form".split()
                for slash in ("", "/")
            ]
            + [
                "<a href=x>",
                "</a>",
                "<br>",
                "<article>",
                "<nav>",
                "<ul>",
                *[" word "] * 6,
            ]
        ),
        max_size=40,
    )
)
def test_arbitrary_markup_yields_features_and_preserves_words(fragments):
    layout = PageLayout(parse_page("".join(fragments)))
    assert sum(block.text.count("word") for block in layout.blocks) == fragments.count(
        " word "
    )
    assert all(
        layout.features(i) and layout.edge(i) >= 0 for i in range(len(layout.blocks))
    )


def score_label_sequence(labels, scores, edges, transitions):
    steps = zip(scores, edges, (0, *labels), labels)
    return sum(
        score * label + transitions[edge][prev][label]
        for score, edge, prev, label in steps
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for length in [*range(9)] * 5:
        inputs = (
            rng.normal(size=length),
            rng.integers(3, size=length),
            rng.normal(size=(3, 2, 2)),
        )
        best = max(
            product((0, 1), repeat=length),
            key=lambda labels: score_label_sequence(labels, *inputs),
        )
        assert viterbi(*(values.tolist() for values in inputs)) == list(best)


def test_loss_matches_brute_force_and_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    chains = [
        Chain(rng.choice(2, n), rng.choice(3, n), np.full(n, 2), rng.choice(7, 2 * n))
        for n in (1, 6, 3)
    ]

    def reference_loss(weights):
        total = 0
        for chain in chains:
            scores = weights[chain.features].reshape(-1, 2).sum(axis=1)
            inputs = scores, chain.edges, weights[7:].reshape(3, 2, 2)
            path_scores = [
                score_label_sequence(labels, *inputs)
                for labels in product((0, 1), repeat=len(scores))
            ]
            total += np.logaddexp.reduce(path_scores) - score_label_sequence(
                chain.labels, *inputs
            )
        return total

    weights = rng.normal(size=19)
    loss, *gradients = loss_and_gradients(
        chains, weights[:7], weights[7:].reshape(3, 2, 2)
    )
    assert loss == pytest.approx(reference_loss(weights))
    expected = [
        (reference_loss(weights + h) - reference_loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(19)
    ]
    assert np.append(*gradients) == pytest.approx(expected, abs=1e-6)


def test_extracts_main_text_from_held_out_pages(spark, model):
    rng = random.Random(1)
    pages = [generate_page(rng) for _ in range(200)]
    df = table(spark, enumerate(html for html, _ in pages))
    result = collect_in_input_order(
        extract_main_text(df, model, html_col="text"), len(pages)
    )
    assert sum(row["text"] == text for row, (_, text) in zip(result, pages)) >= 198


def test_handles_malformed_large_and_deeply_nested_pages(spark, model):
    rng = random.Random(2)
    blocks = ["A title 😀", *(f"{random_text(rng, 20)}." for _ in range(5_000))]
    large_page = f"<div><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</div>"
    pages = [
        large_page,
        large_page,
        "<div>" * 20_000 + large_page,
        "<" * 100_000,
        "<a " * 50_000,
        *edge_case_texts(),
    ]
    df = table(spark, [(None, html) for html in pages])
    result = collect_in_input_order(
        extract_main_text(df, model, html_col="text"), len(pages)
    )
    assert [row["text"] for row in result[:3]] == ["\n\n".join(blocks)] * 3
    assert all(row["n_chars"] == len(row["text"]) for row in result)
    assert all(
        row["text"] == ""
        for row, html in zip(result, pages)
        if not (html or "").strip()
    )


def test_labels_only_pages_with_article_markup(spark):
    article = (
        '<nav>Home</nav><article><header><h1>Title</h1><p class="byline">By me</p></header>'
        '<p>Text.</p><div class="ad-slot">Buy!</div><section id="comments"><p>First!</p></section>'
    )
    pages = spark.createDataFrame(
        [(article,), ("<div>Text.</div>",), (None,)], "html string"
    )
    assert [row.text for row in label_by_markup(pages).collect()] == [
        "Title\n\nText.",
        None,
        None,
    ]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert BlockModel.load(spark, str(tmp_path / "model")) == model


def test_empty_input_returns_no_rows_and_trains_model_that_extracts_nothing(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    model = train_block_model(empty_df)
    assert extract_main_text(empty_df, model).collect() == []
    assert (
        extract_main_text(spark.sql("SELECT '<p>Text.' AS html"), model).first().text
        == ""
    )
