"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of the feature weights at all positions labelled 1, plus a
transition weight per position that depends on its label, the previous label and the edge type
between them. Training maximises the likelihood of the gold labels, with gradients from the
forward-backward algorithm (Lafferty, McCallum and Pereira, "Conditional random fields", 2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gradeloom.llm.arrays import concat_ranges


@dataclass(frozen=True)
class Chain:
    """A training sequence: per-position labels, edge types and feature counts, and flat feature ids."""

    labels: np.ndarray
    edges: np.ndarray
    n_features: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class CrfTrainer:
    """Hyperparameters for mini-batch Adagrad.

    Each step masks a ``dropout`` fraction of the features, so the model cannot rely on any single one.
    """

    steps: int = 1000
    batch_size: int = 48
    learning_rate: float = 0.3
    decay: float = 0.02
    dropout: float = 0.1
    seed: int = 0


def viterbi(
    scores: Sequence[float], edges: Sequence[int], transitions: Sequence
) -> list[bool]:
    """Decode the best label sequence from the score of label 1 at each position. Ties resolve to 0.

    ``transitions[edge][prev_label][label]`` is a transition weight; the initial previous label is 0.
    """
    best_0, best_1, backpointers = 0.0, -np.inf, []
    for score, edge in zip(scores, edges):
        (stay_0, to_1), (to_0, stay_1) = transitions[edge]
        backpointers.append(
            (best_1 + to_0 > best_0 + stay_0, best_1 + stay_1 > best_0 + to_1)
        )
        best_0, best_1 = (
            max(best_0 + stay_0, best_1 + to_0),
            max(best_0 + to_1, best_1 + stay_1) + score,
        )
    label, labels = best_1 > best_0, []
    for prev_labels in reversed(backpointers):
        labels.append(label)
        label = prev_labels[label]
    return labels[::-1]


def fit(
    chains: Sequence[Chain], n_features: int, n_edges: int, trainer: CrfTrainer
) -> tuple[np.ndarray, np.ndarray]:
    """Train and return the feature and transition weights. All are zero if ``chains`` is empty."""
    model = np.zeros(n_features), np.zeros((n_edges, 2, 2))
    accumulators = [np.ones_like(param) for param in model]
    rng = np.random.default_rng(trainer.seed)
    for _ in range(trainer.steps if chains else 0):
        batch = [chains[i] for i in rng.integers(len(chains), size=trainer.batch_size)]
        keep_mask = (
            rng.random(sum(len(chain.features) for chain in batch)) >= trainer.dropout
        )
        _, *grads = loss_and_gradients(batch, *model, keep_mask / (1 - trainer.dropout))
        for param, accumulator, grad in zip(model, accumulators, grads):
            grad += trainer.decay * param
            accumulator += grad * grad
            param -= trainer.learning_rate * grad / np.sqrt(accumulator)
    return model


def loss_and_gradients(
    chains: Sequence[Chain],
    weights: np.ndarray,
    transitions: np.ndarray,
    feature_values: np.ndarray | float = 1.0,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for the feature and transition weights."""
    labels, edges, counts, features = map(
        np.concatenate, zip(*(vars(c).values() for c in chains))
    )
    lengths = np.array([len(chain.labels) for chain in chains])
    padded_idx = concat_ranges(0, lengths), np.repeat(np.arange(len(chains)), lengths)
    positions = np.repeat(np.arange(len(labels)), counts)

    scores = transitions[edges]
    scores[:, :, 1] += np.bincount(
        positions, weights[features] * feature_values, len(labels)
    )[:, None]
    # Pad the chains to equal length. Padding only allows label 0 and adds nothing to the score.
    padded = np.tile([0, -np.inf], (lengths.max(), len(chains), 2, 1))
    padded[padded_idx] = scores
    marginals, log_norms = _marginals(padded)

    gold_idx = (
        np.arange(len(labels)),
        np.where(padded_idx[0] == 0, 0, np.roll(labels, 1)),
        labels,
    )
    errors = marginals[padded_idx]
    errors[gold_idx] -= 1
    transition_grads = np.zeros_like(transitions)
    np.add.at(transition_grads, edges, errors)
    weight_grads = np.bincount(
        features, errors[:, :, 1].sum(axis=1)[positions] * feature_values, len(weights)
    )
    return log_norms.sum() - scores[gold_idx].sum(), weight_grads, transition_grads


def _marginals(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the label-pair marginals per position and chain, and each chain's log-normaliser."""
    forward, backward = np.zeros((2, len(scores) + 1, scores.shape[1], 2))
    forward[0, :, 1] = -np.inf
    for t, step_scores in enumerate(scores):
        path_scores = forward[t, :, :, None] + step_scores
        forward[t + 1] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for t in reversed(range(len(scores))):
        path_scores = scores[t] + backward[t + 1, :, None]
        backward[t] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    log_norms = backward[0, :, 0]
    pair_scores = forward[:-1, :, :, None] + scores + backward[1:, :, None]
    return np.exp(pair_scores - log_norms[:, None, None]), log_norms
