"""A softmax layer in which each example is normalised over the classes of its own group.

In a small network, the logits outnumber all other activations. They are therefore computed one
block at a time and consumed while still in the CPU cache. Logits are scaled to base 2 because
``exp2`` is the cheapest exponential.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# BLAS libraries multiply matrices with this few rows without copying them first.
_MATMUL_ROWS = 224
_BLOCK_ROWS = 3 * _MATMUL_ROWS
# From this group size on, it pays to make a contiguous copy of the transposed weights.
_MIN_ROWS_TO_COPY = _MATMUL_ROWS // 2
# A sum of exponentials within these bounds has neither overflowed nor lost precision.
_LEAST_TOTAL, _MOST_TOTAL = 1e-20, 1e20
_LOG2_E = math.log2(math.e)

# Each run is a group index, a slice of its rows within a block, and their logits.
_Runs = list[tuple[int, slice, np.ndarray]]


class GroupedSoftmax:
    """Compute the target log-probabilities and gradients for a batch of examples.

    Logits are rarely extreme enough to need their maximum subtracted before exponentiation. If the
    normalisers indicate overflow or underflow, the pass is repeated with ``shifted=True``.

    Args:
        weights: one matrix per group, with a row of weights for each class.
        inputs: one row per example, sorted by group.
        bounds: the group boundaries in ``inputs``. Putting larger groups first is fastest.
        targets: the target class of each example.
    """

    def __init__(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        bounds: np.ndarray,
        targets: np.ndarray,
    ):
        self._layer = weights
        self._state = inputs
        self._bounds = bounds.tolist()
        self._ones = np.ones(weights.shape[1], inputs.dtype)
        self._chosen = (
            np.arange(0, len(inputs) * weights.shape[1], weights.shape[1]) + targets
        )
        self._totals = np.empty(len(inputs), inputs.dtype)

    def log_shares(self, shifted: bool = False) -> np.ndarray:
        """Return the natural log-probability of each example's target class."""
        target_logits = np.empty_like(self._totals)
        with np.errstate(all="ignore"):
            for block, logits, target_idx, _ in self._blocks(shifted):
                target_logits[block] = logits.take(target_idx)
                np.exp2(logits, logits).dot(self._ones, self._totals[block])
        if shifted or self._totals_are_precise():
            return target_logits * math.log(2) - np.log(self._totals)
        return self.log_shares(shifted=True)

    def backward(self, weight_grads: np.ndarray, shifted: bool = False) -> np.ndarray:
        """Return the gradient of the negative ``log_shares`` with respect to the inputs.

        Also fills ``weight_grads`` in place for the groups present in the batch.
        """
        input_grads = np.empty_like(self._state)
        last_group = None
        with np.errstate(all="ignore"):
            for block, errors, target_idx, runs in self._blocks(shifted):
                totals = np.exp2(errors, errors).dot(self._ones, self._totals[block])
                errors.ravel()[target_idx] -= totals
                # Normalise the narrow inputs and input gradients instead of every exponential.
                block_grads = input_grads[block]
                scale = (
                    np.reciprocal(totals)
                    .repeat(block_grads.shape[1])
                    .reshape(block_grads.shape)
                )
                np.multiply(self._state[block], scale, block_grads)
                for group, rows, run_errors in runs:
                    run_buffer = block_grads[rows]
                    if group == last_group:
                        weight_grads[group] += run_errors.T.dot(run_buffer)
                    else:
                        run_errors.T.dot(run_buffer, weight_grads[group])
                    run_errors.dot(self._layer[group], run_buffer)
                    last_group = group
                block_grads *= scale
        return (
            input_grads
            if shifted or self._totals_are_precise()
            else self.backward(weight_grads, True)
        )

    def _blocks(
        self, shifted: bool
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, _Runs]]:
        """Yield each block's row slice, logits, flat target indices and runs.

        A run is a slice of rows from one group. The logits buffer is overwritten by the next block.
        """
        block_start, runs, scaled = 0, [], None
        n_examples = len(self._state)
        n_classes = len(self._ones)
        buffer = np.empty((_BLOCK_ROWS + _MATMUL_ROWS, n_classes), self._state.dtype)
        for group, (start, group_end) in enumerate(pairwise(self._bounds)):
            if group_end - start >= _MIN_ROWS_TO_COPY:
                weights_t = (self._layer[group] * _LOG2_E).T.copy()
                # ``dot`` has less call overhead, but zeroes its output first.
                inputs = self._state
                offset = 0
                multiply = np.matmul
            else:
                # Small groups have fewer rows than classes, so scale all remaining inputs once.
                scaled = scaled or (
                    self._state[start:] * _LOG2_E,
                    start,
                    np.ndarray.dot,
                )
                (inputs, offset, multiply), weights_t = scaled, self._layer[group].T
            while start < group_end:
                end = min(start + _MATMUL_ROWS, group_end)
                rows = slice(start - block_start, end - block_start)
                run_logits = multiply(
                    inputs[start - offset : end - offset], weights_t, buffer[rows]
                )
                runs.append((group, rows, run_logits))
                start = end
                if end - block_start >= _BLOCK_ROWS or end == n_examples:
                    logits = buffer[: end - block_start]
                    if shifted:
                        logits -= logits.max(axis=1, keepdims=True)
                    yield slice(block_start, end), logits, self._chosen[
                        block_start:end
                    ] - block_start * n_classes, runs
                    block_start, runs = end, []

    def _totals_are_precise(self) -> bool:
        return bool(
            ((self._totals > _LEAST_TOTAL) & (self._totals < _MOST_TOTAL)).all()
        )
