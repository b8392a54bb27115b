"""Score documents by masked pseudo-likelihood, using a model trained on the corpus itself.

Each word is masked in turn and predicted from its left and right context; a document's score is
the sum of these log-probabilities (Salazar et al., "Masked language model scoring", 2020). The most
frequent words in the corpus are one token each, and the rest are split into subword pieces (see
``vocabulary``). The network takes both as inputs and targets. Whole-word masking keeps a word's
later pieces from leaking its earlier ones (Kauf and Ivanova, "A better way to do masked language
model scoring", 2023).

Training covers every word in the corpus. In each round, tasks train replicas of the network on
their own documents, and the updates are averaged. The replica count follows the text size in bytes
rather than the input partitioning, because averaging many replicas makes only about as much
progress as a single one does. Only word counts and weight updates are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gradeloom.llm.arrays import lengths_to_bounds, segment_sums
from gradeloom.llm.tables import OperatorInput, column_named, materialize
from gradeloom.llm.texts import Texts, slice_by_bytes
from gradeloom.llm.vocabulary import Vocabulary, count_words
from gradeloom.llm.window_network import (
    Batch,
    NetworkShape,
    ForwardPass,
    Spellings,
    init_weights,
)
from gradeloom.operators.skew import repartition_small_scan

_SCORING_BATCH_SIZE = 16384
# Train on this many consecutive words together, since their context windows mostly overlap.
_PASSAGE_WORDS = 32
_SCORES_SCHEMA = "n_words long, log_likelihood double"
_SUMS_SCHEMA = "slice int, sums binary"
_NUM_SLICES = 64
# Tree aggregation fan-in: one task sums the updates of this many replicas before the final sum.
_REPLICAS_PER_LANE = 512
# Adagrad accumulators are similar across replicas, so only this many replicas report theirs.
_REPORTING_REPLICAS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each epoch runs in ``rounds`` that each double the text seen so far.

    A round trains one replica of the network per ``bytes_per_copy``, and at most one per partition.
    """

    epochs: int = 1
    rounds: int = 5
    bytes_per_copy: int = 8 << 20
    batch_size: int = 4096
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """The model shipped to every task. Its size depends on ``shape``: about 4 MB by default.

    Attributes:
        squares: the accumulated squared gradients, which Adagrad uses to scale its steps.
    """

    shape: NetworkShape
    vocabulary: Vocabulary
    weights: np.ndarray
    squares: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as Parquet to a new directory."""
        spark.createDataFrame(pa.Table.from_pylist([asdict(self)])).write.parquet(
            folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MaskedModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(folder).first()
        vocab_row = row.vocabulary
        token_arrays = (
            np.array(vocab_row[name], np.int64) for name in ("keys", "pieces", "ids")
        )
        return cls(
            NetworkShape(**row.shape.asDict()),
            Vocabulary(*token_arrays, np.array(vocab_row.frequencies)),
            np.array(row.weights, np.float32),
            np.array(row.squares, np.float32),
        )


def train_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    training: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    n_pieces: int = 3840,
) -> MaskedModel:
    """Train on every word of every row. With no words, the model is uniform over bytes.

    The ``shape.n_tokens`` most frequent words are one token each. The network gets extra clusters
    for the subword tokens that encode the rest: all single bytes, and ``n_pieces`` longer pieces.

    Nulls are treated as empty, and rows are not deduplicated. The weights depend on row order, as
    in any stochastic gradient descent, but many small partitions give as good a model as one.
    """
    texts_df = docs.select(column_named(text_col).cast("string").alias("text"))
    word_counts_df = materialize(count_words(texts_df))
    vocabulary = Vocabulary.of(word_counts_df, shape.n_tokens, n_pieces)
    shape = shape.with_room_for(len(vocabulary.ids))
    # Give every piece a non-zero prior, even if no word in the corpus uses it.
    prior = np.pad(
        vocabulary.frequencies.clip(min=1), (0, shape.n_tokens - len(vocabulary.ids))
    )
    weights = init_weights(shape, prior, training.seed)
    model = MaskedModel(shape, vocabulary, weights, np.ones_like(weights))
    for epoch in range(training.epochs):
        bucket = pmod(
            xxhash64("text", lit(training.seed + epoch)), 2 ** (training.rounds - 1)
        )
        assigned_df = texts_df.withColumn(
            "round", when(bucket > 0, F.length(F.bin(bucket))).otherwise(0)
        )
        round_sizes_df = (
            assigned_df.filter("text != ''")
            .groupBy("round")
            .agg(F.sum(octet_length("text")))
        )
        for round_id, n_bytes in sorted(round_sizes_df.collect()):
            round_df = assigned_df.filter(col("round") == round_id).select("text")
            n_replicas = -(-n_bytes // training.bytes_per_copy)
            model = _train_round(model, round_df.coalesce(n_replicas), training)
    return model


def score_documents(
    docs: DataFrame,
    model: MaskedModel,
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Score each document. Rows are scored independently, so duplicates get the same score.

    Texts are never truncated, and scoring one takes about 50 times its size in memory. Empty input
    gives an empty result.

    Returns:
        Per input row: the ``carry`` columns, ``n_words``, ``log_likelihood`` (summed natural
        logarithms; 0 for a null or blank text) and ``perplexity`` per word (null for such a text).
    """
    source = OperatorInput(docs, carry, ["n_words", "log_likelihood", "perplexity"])
    input_df = repartition_small_scan(
        source.select(text=source[text_col].cast("string"))
    )
    schema = StructType(
        [*input_df.drop("text").schema, *StructType.fromDDL(_SCORES_SCHEMA)]
    )
    scored_df = input_df.mapInArrow(partial(_scores, model=model), schema)
    mean_log_likelihood = try_divide("log_likelihood", "n_words")
    return source.result(scored_df.withColumn("perplexity", exp(-mean_log_likelihood)))


class Examples:
    """The concatenated words of a batch of texts, padded so that no window spans two texts.

    Attributes:
        n_words: the word count of each text.
        bounds: offsets that split the word positions yielded by ``batches`` by text.
    """

    def __init__(self, model: MaskedModel, texts: Texts):
        spans = texts.words()
        self._radius = model.shape.radius
        words = texts.slices(spans.starts, spans.ends).dictionary_encode()
        tokenized = model.vocabulary.spell(Texts.of(words.dictionary))
        self._spellings = Spellings.of(model.shape, *tokenized)
        self._edge = len(words.dictionary)
        self.n_words = np.diff(spans.bounds)
        self.bounds = lengths_to_bounds(self.n_words + self._radius)
        pad_positions = np.repeat(spans.bounds, self._radius)
        self._words = np.insert(words.indices.to_numpy(), pad_positions, self._edge)

    def batches(self, size: int) -> Iterator[tuple[np.ndarray, Batch]]:
        """Yield all tokens in order, ``size`` at a time, with each token's word position."""
        return self._batches(self._words, self._words != self._edge, size)

    def shuffled_batches(self, size: int, rng: np.random.Generator) -> Iterator[Batch]:
        """Yield all tokens, shuffled by short passage. Each word keeps its full context window."""
        length = _PASSAGE_WORDS + 2 * self._radius
        padded = np.pad(self._words, (0, length), constant_values=self._edge)
        passages = rng.permutation(
            sliding_window_view(padded, length)[::_PASSAGE_WORDS]
        )
        is_target = (passages != self._edge) & np.pad(
            np.ones(_PASSAGE_WORDS, bool), self._radius
        )
        return (
            batch
            for _, batch in self._batches(passages.ravel(), is_target.ravel(), size)
        )

    def _batches(
        self, words: np.ndarray, is_target: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, Batch]]:
        """Batch the tokens of the ``is_target`` words. A long word may span several batches."""
        positions = np.flatnonzero(is_target)
        radius = self._radius
        targets, word_indices = self._spellings.positions(words.take(positions))
        for start in range(0, len(targets), size):
            chunk = slice(start, start + size)
            centres = positions.take(word_indices[chunk])
            offset = centres[0] - radius
            context = words[offset : centres[-1] + radius + 1].astype(np.intp)
            if centres[0] == centres[-1]:
                # No context window includes this word, so avoid re-embedding it for each batch.
                context[radius] = self._edge
            yield centres - radius, Batch(
                self._spellings, context, centres - offset, targets[chunk]
            )


def _scores(
    batches: Iterator[pa.RecordBatch], model: MaskedModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            examples = Examples(model, Texts.of(batch["text"][chunk]))
            scores = np.zeros(examples.bounds[-1])
            for positions, minibatch in examples.batches(_SCORING_BATCH_SIZE):
                log_probs = ForwardPass(
                    model.shape, model.weights, minibatch
                ).log_probabilities
                np.add.at(scores, positions, log_probs)
            yield (
                batch[chunk]
                .append_column("n_words", pa.array(examples.n_words))
                .append_column(
                    "log_likelihood", pa.array(segment_sums(scores, examples.bounds))
                )
                .drop_columns("text")
            )


def _train_round(
    model: MaskedModel, texts_df: DataFrame, training: TrainingConfig
) -> MaskedModel:
    """Train one replica per partition and average the updates, weighted by word count."""
    slices = materialize(
        texts_df.mapInArrow(
            partial(_train_replica, model=model, training=training), _SUMS_SCHEMA
        )
        .withColumn("lane", floor(spark_partition_id() / _REPLICAS_PER_LANE))
        .repartition("slice", "lane")
        .mapInArrow(_sum_slices, _SUMS_SCHEMA)
        .repartition("slice")
        .mapInArrow(_sum_slices, _SUMS_SCHEMA)
    ).toArrow()
    sums = np.frombuffer(
        b"".join(slices.sort_by("slice")["sums"].to_pylist()), np.float32
    )
    mean_deltas = [row[1:] / row[0] for row in sums.reshape(-1, len(model.weights) + 1)]
    updates = zip(("weights", "squares"), mean_deltas)
    return replace(
        model, **{name: getattr(model, name) + delta for name, delta in updates}
    )


def _train_replica(
    batches: Iterator[pa.RecordBatch], model: MaskedModel, training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Run Adagrad over one partition. Yield its word count and the updates weighted by it."""
    weights = model.weights.copy()
    squares = model.squares.copy()
    layers = list(zip(model.shape.layers(weights)[1], model.shape.layers(squares)[1]))
    rng, n_words = np.random.default_rng(training.seed), 0
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            examples = Examples(model, Texts.of(batch["text"][chunk]))
            n_words += int(examples.n_words.sum())
            for minibatch in examples.shuffled_batches(training.batch_size, rng):
                for layer, rows, gradients in ForwardPass(
                    model.shape, weights, minibatch
                ).slopes():
                    _descend(*layers[layer], rows, gradients, training.learning_rate)
    if n_words:
        deltas = [weights - model.weights]
        if TaskContext.get().partitionId() < _REPORTING_REPLICAS:
            deltas.append(squares - model.squares)
        sums = [
            np.array_split(np.append(1, delta) * n_words, _NUM_SLICES)
            for delta in deltas
        ]
        yield _slices_to_record_batch(dict(enumerate(chain(*sums))))


def _descend(
    weights: np.ndarray,
    squares: np.ndarray,
    rows: slice | np.ndarray,
    slopes: np.ndarray,
    rate: float,
) -> None:
    """Apply one in-place Adagrad step to the given rows of a layer."""
    if isinstance(rows, slice):
        _adagrad_step(weights[rows], squares[rows], slopes, rate)
        return
    gathered = weights.take(rows, axis=0), squares.take(rows, axis=0)
    _adagrad_step(*gathered, slopes, rate)
    # Scattering the rows back is fastest when each row is viewed as a single element.
    row_dtype = f"V{weights[0].nbytes}"
    for matrix, updated_rows in zip((weights, squares), gathered):
        matrix.view(row_dtype).put(rows, updated_rows.view(row_dtype))


def _adagrad_step(
    weights: np.ndarray, squares: np.ndarray, slopes: np.ndarray, rate: float
) -> None:
    steps = np.square(slopes)
    squares += steps
    np.divide(slopes, np.sqrt(squares, out=steps), out=steps)
    steps *= rate
    weights -= steps


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for slice_id, sums in zip(batch["slice"].to_pylist(), batch["sums"]):
            totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                sums.as_py(), np.float32
            )
    yield _slices_to_record_batch(totals)


def _slices_to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array(
        [values.astype(np.float32).tobytes() for values in slices.values()], pa.binary()
    )
    return pa.record_batch({"slice": pa.array(list(slices), pa.int32()), "sums": sums})
