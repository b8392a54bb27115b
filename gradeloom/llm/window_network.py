"""A small neural network that predicts a masked word from its left and right context.

A word consists of one or more tokens and is embedded as the position-weighted sum of their
embeddings. It is predicted token by token, conditioned on the context window and on the preceding
tokens of the same word (the prefix).

These inputs are concatenated and passed through one hidden layer. The output is a two-level softmax
over ids sorted by frequency (Grave et al., "Efficient softmax approximation for GPUs", 2017): the
head predicts a frequent token or a cluster of rare tokens, and the tail predicts a token within
that cluster. A constant 1 is appended to each layer's input to provide the bias term.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from gradeloom.llm.arrays import concat_ranges
from gradeloom.llm.grouped_softmax import GroupedSoftmax

# Multiplying a tall-and-skinny matrix is fastest in chunks of this many rows.
_MATMUL_CHUNK_SIZE = 640
# Gradients for this many clusters stay in a core's cache between operations.
_CLUSTER_CHUNK_SIZE = 16
_EMBEDDINGS, _HIDDEN, _HEAD, _TAIL = range(4)


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``radius`` context words per side, ``embedding`` size, ``hidden`` units."""

    radius: int = 2
    embedding: int = 12
    hidden: int = 31
    frequent: int = 48
    clusters: int = 48
    cluster_size: int = 128

    @property
    def n_tokens(self) -> int:
        """Output vocabulary size. Also the id of the padding token that marks text boundaries."""
        return self.frequent + self.clusters * self.cluster_size

    def with_room_for(self, n_tokens: int) -> "NetworkShape":
        """Return a copy with clusters added as needed to cover ``n_tokens`` ids."""
        min_clusters = -(-(n_tokens - self.frequent) // self.cluster_size)
        return replace(self, clusters=max(self.clusters, min_clusters))

    def layers(
        self, weights: np.ndarray | None = None
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the flat weight array (zeros by default) and views of its four layers."""
        shapes = [
            (self.n_tokens + 1, self.embedding),
            (self.hidden, 3 * self.radius * self.embedding + 1),
            (self.frequent + self.clusters, self.hidden + 1),
            (self.clusters, self.cluster_size, self.hidden + 1),
        ]
        offsets = [0, *accumulate(map(math.prod, shapes))]
        weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        spans = zip(pairwise(offsets), shapes)
        return weights, [
            weights[start:end].reshape(shape) for (start, end), shape in spans
        ]


@dataclass(frozen=True)
class Spellings:
    """Tokenized words, stored as a ragged array.

    Word ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``; ``places`` is each token's index in its word.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, shape: NetworkShape, tokens: np.ndarray, bounds: np.ndarray
    ) -> "Spellings":
        """Build from tokenized words, appending a padding word that marks text boundaries."""
        bounds = np.append(bounds, bounds[-1] + 1)
        word_positions = _downcast(concat_ranges(0, np.diff(bounds)))
        return cls(_downcast(np.append(tokens, shape.n_tokens)), bounds, word_positions)

    def positions(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the words' tokens, and each token's index into ``word_ids``."""
        starts = self.bounds.take(word_ids)
        lengths = self.bounds.take(word_ids + 1) - starts
        return concat_ranges(starts, lengths), np.repeat(
            np.arange(len(word_ids)), lengths
        )

    def before(self, positions: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` preceding tokens, one row per lag, padded before the word start."""
        lags = np.arange(1, count + 1)[:, None]
        in_word = self.places.take(positions) >= lags
        return self.tokens.take(np.where(in_word, positions - lags, -1))


def init_weights(shape: NetworkShape, counts: np.ndarray, seed: int) -> np.ndarray:
    """Initialise weights to predict the unigram distribution of ``counts`` for any context."""
    weights, (embeddings, hidden, head, tail) = shape.layers()
    rng = np.random.default_rng(seed)
    embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
    hidden[:] = rng.normal(0, hidden.shape[1] ** -0.5, hidden.shape)
    head_counts, tail_counts = np.split(counts + 1e-3, [shape.frequent])
    tail_counts = tail_counts.reshape(shape.clusters, shape.cluster_size)
    head[:, -1] = np.log(np.append(head_counts, tail_counts.sum(axis=1)))
    tail[:, :, -1] = np.log(tail_counts)
    return weights


@dataclass(frozen=True)
class Batch:
    """A contiguous span of text and the target tokens to predict in it.

    Attributes:
        words: the text, as word ids into ``spellings``.
        centres: the index in ``words`` of each target's word, in ascending order. Each must have
            a full context window.
        targets: the index of each target in ``spellings.tokens``.
    """

    spellings: Spellings
    words: np.ndarray
    centres: np.ndarray
    targets: np.ndarray


class ForwardPass:
    """A forward pass over one batch. Each word is embedded once and reused across its windows.

    The hidden pre-activations have one row per window, used for the first token of its centre word,
    followed by one row per target that is a continuation (non-initial) token. The activations have
    one row per target, sorted so that targets in the same cluster are contiguous.
    """

    def __init__(self, shape: NetworkShape, weights: np.ndarray, batch: Batch):
        self._shape = shape
        self._weights = weights
        spellings = batch.spellings
        embeddings, hidden, head, tail = shape.layers(weights)[1]
        self._n_windows = len(batch.words) - 2 * shape.radius
        self._slots = _window_indices(shape.radius)
        self._embed_words(embeddings, spellings, batch.words)
        continuations = (spellings.places.take(batch.targets) > 0).nonzero()[0]
        self._earlier = spellings.before(
            batch.targets.take(continuations), shape.radius
        ).T.ravel()
        # A first token's prefix is all padding. Continuation prefixes are stored as deltas from it.
        self._edges = embeddings.take([shape.n_tokens] * shape.radius, axis=0).ravel()
        self._spelled = embeddings.take(self._earlier, axis=0).reshape(
            -1, len(self._edges)
        )
        self._spelled -= self._edges

        ids = spellings.tokens.take(batch.targets).astype(np.int32)
        clusters = np.maximum((ids - shape.frequent) // shape.cluster_size, -1)
        order = self._order = _downcast(clusters + 1).argsort(kind="stable")
        ids = ids.take(order)
        clusters = clusters.take(order)
        input_rows = batch.centres - shape.radius
        self._later_windows = input_rows.take(continuations)
        input_rows[continuations] = np.arange(
            self._n_windows, self._n_windows + len(continuations)
        )
        self._sources = input_rows.take(order)
        self._state = self._hidden_inputs(hidden).take(self._sources, axis=0)
        np.tanh(self._state, out=self._state)[:, -1] = 1

        tail = tail[: clusters[-1] + 1]
        self._output_shapes = head.shape, tail.shape
        bounds = clusters.searchsorted(np.arange(len(tail) + 1, dtype=clusters.dtype))
        self._rare = slice(bounds[0], None)
        tail_labels = (
            ids[self._rare] - shape.frequent - clusters[self._rare] * shape.cluster_size
        )
        ids[self._rare] = shape.frequent + clusters[self._rare]
        self._head = GroupedSoftmax(
            head[None], self._state, np.array([0, len(ids)]), ids
        )
        self._tail = GroupedSoftmax(
            tail, self._state[self._rare], bounds - bounds[0], tail_labels
        )

    @cached_property
    def log_probabilities(self) -> np.ndarray:
        """The natural log-probability of each target, in batch order."""
        sorted_log_probs = self._head.log_shares()
        log_probs = np.empty(len(self._order))
        sorted_log_probs[self._rare] += self._tail.log_shares()
        log_probs.put(self._order, sorted_log_probs)
        return log_probs

    def slopes(self) -> Iterator[tuple[int, slice | np.ndarray, np.ndarray]]:
        """Yield the ``gradient`` in chunks of (layer index, row indices, row gradients).

        Each row is yielded at most once, and omitted rows have zero gradient. A chunk's weights are
        not read again, so the caller may update them in place before requesting the next chunk.
        """
        head_grad, tail_grad = (
            np.zeros(shape, self._state.dtype) for shape in self._output_shapes
        )
        tail_state_grad = self._tail.backward(tail_grad)
        for clusters in _pieces(len(tail_grad), _CLUSTER_CHUNK_SIZE)[::-1]:
            yield _TAIL, clusters, tail_grad[clusters]
        state_grad = self._head.backward(head_grad[None])
        yield _HEAD, slice(None), head_grad
        state_grad[self._rare] += tail_state_grad
        for rows in _pieces(len(state_grad), 2 * _MATMUL_CHUNK_SIZE):
            squares = np.square(self._state[rows])
            state_grad[rows] *= np.subtract(1, squares, out=squares)

        # A window row has no target if the first token of its centre word is not in the batch.
        target_rows = np.full(self._n_windows + len(self._spelled), -1)
        target_rows[self._sources] = np.arange(len(state_grad))
        input_grad = state_grad.take(target_rows, axis=0)
        input_grad[target_rows < 0] = 0
        window_grad = input_grad[: self._n_windows]
        continuation_grad = input_grad[self._n_windows :]
        first_token_grad = _sum_rows(window_grad)
        bias_grad = first_token_grad + _sum_rows(continuation_grad)
        _scatter_add_rows(window_grad, self._later_windows, continuation_grad)
        context_weight_grad = sum(
            context.T.dot(window_grad[rows]) for rows, context in self._windows()
        )
        prefix_weight_grad = self._edges[:, None] * bias_grad + _sum_outer_products(
            self._spelled, continuation_grad
        )
        yield _HIDDEN, slice(None), np.concatenate(
            [context_weight_grad, prefix_weight_grad, bias_grad[None]]
        ).T[:-1]
        yield _EMBEDDINGS, *self._embedding_slopes(
            window_grad, continuation_grad, first_token_grad
        )

    def gradient(self) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood with respect to all weights."""
        gradient, layers = self._shape.layers(np.zeros_like(self._weights))
        for layer, rows, row_grads in self.slopes():
            layers[layer][rows] = row_grads
        return gradient

    def _embed_words(
        self, embeddings: np.ndarray, spellings: Spellings, word_ids: np.ndarray
    ) -> None:
        """Embed each word as its first token plus a weighted sum of its continuation tokens."""
        starts = spellings.bounds.take(word_ids)
        n_continuations = spellings.bounds[1:].take(word_ids) - starts - 1
        self._owners = np.arange(len(word_ids)).repeat(n_continuations)
        offsets = n_continuations.cumsum() - n_continuations
        positions = np.arange(1, len(self._owners) + 1) - offsets.take(self._owners)
        self._firsts = spellings.tokens.take(starts)
        self._further = spellings.tokens.take(starts.take(self._owners) + positions)
        self._shares = _token_position_weights(positions.astype(embeddings.dtype))[
            :, None
        ]
        self._vectors = embeddings.take(self._firsts, axis=0)
        continuation_vectors = embeddings.take(self._further, axis=0)
        continuation_vectors *= self._shares
        _scatter_add_rows(self._vectors, self._owners, continuation_vectors)

    def _windows(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield chunks of windows as (row slice, concatenated context word vectors)."""
        for rows in _pieces(self._n_windows):
            indices = self._slots[: rows.stop - rows.start]
            yield rows, self._vectors[rows.start :].take(indices, axis=0).reshape(
                len(indices), -1
            )

    def _hidden_inputs(self, hidden: np.ndarray) -> np.ndarray:
        # An extra zero-weight unit reserves a column for the constant bias input.
        kernel = np.zeros((hidden.shape[1], len(hidden) + 1), hidden.dtype)
        kernel[:, :-1], context_dim = (
            hidden.T,
            2 * self._shape.radius * self._shape.embedding,
        )
        self._of_window, self._of_earlier = kernel[:context_dim], kernel[context_dim:-1]
        bias = kernel[-1] + self._edges.dot(self._of_earlier)
        tiled_bias = bias[None].repeat(_MATMUL_CHUNK_SIZE, axis=0)
        inputs = np.empty((self._n_windows + len(self._spelled), len(bias)), bias.dtype)
        window_inputs = inputs[: self._n_windows]
        continuation_inputs = inputs[self._n_windows :]
        for rows, context in self._windows():
            chunk = np.matmul(context, self._of_window, window_inputs[rows])
            chunk += tiled_bias[: len(chunk)]
        for rows in _pieces(len(continuation_inputs)):
            chunk = np.matmul(
                self._spelled[rows], self._of_earlier, continuation_inputs[rows]
            )
            chunk += window_inputs.take(self._later_windows[rows], axis=0)
        return inputs

    def _embedding_slopes(
        self,
        window_grad: np.ndarray,
        continuation_grad: np.ndarray,
        first_token_grad: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct input token ids (padding last) and their embedding gradients."""
        shape = self._shape
        offsets = self._slots[0].tolist()
        context_grads = (self._of_window @ window_grad.T).reshape(
            len(offsets), shape.embedding, -1
        )
        word_grad_t = np.zeros(
            (shape.embedding, len(self._firsts)), context_grads.dtype
        )
        for offset, grads in zip(offsets, context_grads):
            word_grad_t[:, offset : offset + self._n_windows] += grads
        word_grad = word_grad_t.T.copy()
        subword_grad = word_grad.take(self._owners, axis=0)
        subword_grad *= self._shares
        prefix_grad = _chunked_matmul(continuation_grad, self._of_earlier.T).reshape(
            -1, shape.embedding
        )

        input_ids = np.concatenate(
            [self._firsts, self._further, self._earlier], dtype=np.intp
        )
        is_used = np.zeros(shape.n_tokens + 1, bool)
        is_used[input_ids] = is_used[-1] = True
        unique_ids = is_used.nonzero()[0]
        row_by_id = np.empty(len(is_used), np.intp)
        row_by_id[unique_ids] = np.arange(len(unique_ids))
        grads = np.zeros((len(unique_ids), shape.embedding), context_grads.dtype)
        grads[-1] = (
            self._of_earlier.dot(first_token_grad).reshape(shape.radius, -1).sum(axis=0)
        )
        _scatter_add_rows(
            grads,
            row_by_id.take(input_ids),
            np.concatenate([word_grad, subword_grad, prefix_grad]),
        )
        return unique_ids, grads


def _token_position_weights(positions: np.ndarray) -> np.ndarray:
    """Return each token's weight in its word embedding, given its position in the word."""
    return 1 / np.sqrt(1 + positions)


def _window_indices(radius: int) -> np.ndarray:
    """Return the context word indices for the first chunk of windows in a text."""
    return np.arange(_MATMUL_CHUNK_SIZE)[:, None] + np.delete(
        np.arange(2 * radius + 1), radius
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest dtype that fits the values, for faster sorting and lookups."""
    return values.astype(np.min_scalar_type(values.max()))


def _chunked_matmul(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    weights = np.ascontiguousarray(weights)
    product = np.empty((len(matrix), weights.shape[1]), matrix.dtype)
    for rows in _pieces(len(matrix)):
        np.matmul(matrix[rows], weights, product[rows])
    return product


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the row-wise outer products of two matrices (``left.T @ right``), in chunks."""
    return sum(left[rows].T.dot(right[rows]) for rows in _pieces(len(left)))


def _pieces(n_rows: int, size: int = _MATMUL_CHUNK_SIZE) -> list[slice]:
    return [slice(start, min(start + size, n_rows)) for start in range(0, n_rows, size)]


def _sum_rows(rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows), rows.dtype).dot(rows)


def _scatter_add_rows(
    target: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Add ``rows`` to ``target`` at ``indices``, in place.

    If the column count is even, columns are viewed as complex numbers to process two at a time.
    """
    if target.shape[1] % 2 == 0:
        complex_dtype = np.promote_types(target.dtype, np.complex64)
        target = target.view(complex_dtype)
        rows = rows.view(complex_dtype)
    for column, values in zip(target.T, rows.T):
        np.add.at(column, indices, values)
