"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Tasks split pages into blocks (``page_blocks``) and compute their features (``block_features``). The
CRF (``chain_crf``) is trained on a bounded sample of labelled pages, so the model is small enough to
ship with every task. Extraction is a single narrow transformation with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, lit, nullif, xxhash64

from gradeloom.llm.arrays import lengths_to_bounds
from gradeloom.llm.block_features import EDGES, FIRST, PageLayout
from gradeloom.llm.chain_crf import Chain, CrfTrainer, fit, viterbi
from gradeloom.llm.page_blocks import parse_page
from gradeloom.llm.tables import OperatorInput, column_named, materialize
from gradeloom.operators.skew import repartition_small_scan

_BLOCK_SEPARATOR = "\n\n"
_CHAIN_SCHEMA = "labels array<int>, edges array<int>, features array<array<string>>"
# Maximum blocks per training chain; longer pages are split into several chains.
_CHAIN_BLOCKS = 128
_MODEL_SCHEMA = "weights map<string, double>, transitions array<array<array<double>>>"


@dataclass(frozen=True)
class BlockModel:
    """A trained CRF: ``weights`` keyed by feature name, and the ``transitions`` for ``viterbi``."""

    weights: dict[str, float]
    transitions: list

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        spark.createDataFrame(
            [(self.weights, self.transitions)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BlockModel":
        """Load a model written by ``save``."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def labels(self, layout: PageLayout) -> list[bool]:
        """Predict which blocks of a page are main text. Unknown features have zero weight."""
        indices = range(len(layout.blocks))
        weights = self.weights
        scores = [
            sum(weights.get(name, 0.0) for name in layout.features(i)) for i in indices
        ]
        return viterbi(scores, [layout.edge(i) for i in indices], self.transitions)


def train_block_model(
    labelled_pages: DataFrame,
    max_pages: int = 2_000,
    trainer: CrfTrainer = CrfTrainer(),
    html_col: str = "html",
    text_col: str = "text",
) -> BlockModel:
    """Train a model on pages labelled with their main text, with blocks separated by blank lines.

    Rows with null text are unlabelled and skipped; empty text means the page has no main text.
    Duplicate rows are not removed. If there are no labelled blocks, the model drops every block.

    Args:
        labelled_pages: the training pages.
        max_pages: the size of the random sample drawn from larger inputs. A page of over 128
            blocks counts as several, so this bounds driver memory and model size.
        trainer: the training hyperparameters.
        html_col: the column containing the page HTML.
        text_col: the column containing the main text.
    """
    pages = labelled_pages.select(
        *(column_named(name).cast("string") for name in (html_col, text_col))
    )
    pages = pages.toDF("html", "text")
    fraction = min(1.0, max_pages / max(1, pages.filter("text IS NOT NULL").count()))
    sample = repartition_small_scan(
        pages.filter("text IS NOT NULL").sample(fraction, trainer.seed)
    )
    chains = materialize(sample.mapInArrow(_build_training_chains, _CHAIN_SCHEMA))
    table = chains.orderBy(xxhash64(*chains.columns)).limit(max_pages).toArrow()

    blocks = table["features"].combine_chunks().flatten()
    feature_names = blocks.flatten().dictionary_encode()
    counts = pc.list_value_length(blocks).to_numpy()
    chain_ends = lengths_to_bounds(pc.list_value_length(table["labels"]).to_numpy())[1:]
    per_block = [
        *(pc.list_flatten(table[name]).to_numpy() for name in ("labels", "edges")),
        counts,
    ]
    fields = [np.split(values, chain_ends) for values in per_block]
    fields.append(
        np.split(
            feature_names.indices.to_numpy(), lengths_to_bounds(counts)[chain_ends]
        )
    )
    chains = list(map(Chain, *fields))[:-1]
    weights, transitions = fit(
        chains, len(feature_names.dictionary), len(EDGES), trainer
    )
    weights_by_name = dict(zip(feature_names.dictionary.to_pylist(), weights.tolist()))
    return BlockModel(weights_by_name, transitions.tolist())


def extract_main_text(
    pages: DataFrame,
    model: BlockModel,
    html_col: str = "html",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the blocks of each page that the model labels as main text.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Null, empty and malformed HTML is accepted. Pages are processed independently, so duplicate rows
    get the same text, and a tied score drops the block. Pages of any length or depth are parsed in
    full, in linear time and about 1 KB of memory per element. Empty input gives empty output.

    Returns:
        One row per input row with the ``carry`` columns, ``text`` (the kept blocks in page order,
        separated by blank lines; empty if there are none) and ``n_chars``, its length in code points.
    """
    source = OperatorInput(pages, carry, ["text", "n_chars"])
    extract_udf = _make_page_udf(partial(_extract_labelled_text, labels=model.labels))
    rows = repartition_small_scan(source.select(html=source[html_col].cast("string")))
    texts = rows.withColumn("text", extract_udf("html"))
    return source.result(texts.withColumn("n_chars", length("text").cast("long")))


def label_by_markup(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Derive weak labels from the markup of unlabelled pages, returning ``html`` and ``text``.

    ``text`` is the content of ``article`` or ``main`` elements, excluding parts whose tags or names
    indicate boilerplate. It is null, meaning unlabelled, if the page has no such content.
    """
    extract_udf = _make_page_udf(
        partial(_extract_labelled_text, labels=_get_markup_labels)
    )
    rows = pages.select(column_named(html_col).cast("string").alias("html"))
    return rows.withColumn("text", nullif(extract_udf("html"), lit("")))


def _get_markup_labels(layout: PageLayout) -> list[bool]:
    return [layout.is_marked_main(i) for i in range(len(layout.blocks))]


def _extract_labelled_text(html: str | None, labels) -> str:
    layout = PageLayout(parse_page(html))
    return _BLOCK_SEPARATOR.join(
        block.text for block, is_main in zip(layout.blocks, labels(layout)) if is_main
    )


def _make_page_udf(extract_text):
    def apply(pages: pa.Array) -> pa.Array:
        return pa.array((extract_text(page.as_py()) for page in pages), pa.string())

    return arrow_udf(apply, "string")


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield training chains, labelling a block 1 if it aligns with a block of the page's main text."""
    for html, text in (row for batch in batches for row in zip(*batch.columns)):
        layout = PageLayout(parse_page(html.as_py()))
        gold_blocks = [
            " ".join(block.split()) for block in re.split(r"\n\s*\n", text.as_py())
        ]
        labels = np.zeros(len(layout.blocks), np.int32)
        parsed_blocks = [block.text for block in layout.blocks]
        for match in SequenceMatcher(
            None, parsed_blocks, gold_blocks
        ).get_matching_blocks():
            labels[match.a : match.a + match.size] = 1
        for start in range(0, len(labels), _CHAIN_BLOCKS):
            indices = range(start, min(start + _CHAIN_BLOCKS, len(labels)))
            edges = np.array([FIRST, *map(layout.edge, indices[1:])], np.int32)
            features = [layout.features(i) for i in indices]
            chain = {"labels": labels[indices], "edges": edges, "features": features}
            yield pa.record_batch({name: [values] for name, values in chain.items()})
