"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) on named binary features.

Sequences are processed in batches: each time step of the forward, backward and Viterbi passes is vectorized over them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, cycle, repeat

import numpy as np

# The active feature names at each position of one sequence.
Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class Crf:
    """A trained linear-chain CRF.

    ``weights`` has one row per feature, plus a final row of zeros for unknown features. The last row of
    ``transitions`` holds the start scores.
    """

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: Sequence[Chain]) -> list[np.ndarray]:
        """Return the most likely states of each sequence using Viterbi decoding. Ties go to the lower state index."""
        batch = _ChainBatch(sequences, self.features)
        best_scores = batch.scores(self.weights, self.transitions[-1])
        backpointers = np.zeros(best_scores.shape, np.int64)
        for indices in batch.steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions[:-1]
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        states = best_scores.argmax(axis=1)
        for indices in reversed(batch.steps):
            states[indices - 1] = backpointers[indices, states[indices]]
        return np.split(states, np.cumsum([len(seq) for seq in sequences]))[:-1]


def fit_crf(
    sequences: Sequence[Chain],
    labels: Sequence[Sequence[int]],
    n_states: int,
    l2_penalty: float = 0.1,
    n_steps: int = 300,
    learning_rate: float = 0.15,
    batch_size: int = 256,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of ``labels`` with Adam.

    Features that occur in only one sequence are dropped.
    """
    counts = Counter(
        name for seq in sequences for name in set(chain.from_iterable(seq))
    )
    features = {
        name: index
        for index, name in enumerate(
            sorted(name for name in counts if counts[name] > 1)
        )
    }
    n_batches = len(sequences) // batch_size + 1
    batches = [_ChainBatch(sequences[i::n_batches], features) for i in range(n_batches)]
    batch_targets = [
        np.eye(n_states)[np.fromiter(chain(*labels[i::n_batches]), np.int64)]
        for i in range(n_batches)
    ]
    parameters = np.zeros((len(features) + 1 + n_states + 1, n_states))
    weights, transitions = np.split(parameters, [len(features) + 1])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step, batch, targets in zip(
        range(1, n_steps + 1), cycle(batches), cycle(batch_targets)
    ):
        grad = (
            n_batches * batch.gradient(weights, transitions, targets)
            + l2_penalty * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= learning_rate * (1 - step / (n_steps + 1)) * update
    return Crf(features, weights, transitions)


class _ChainBatch:
    """A batch of concatenated sequences. ``steps`` holds the flat indices for each time step after the first."""

    def __init__(self, sequences: Sequence[Chain], features: dict[str, int]):
        positions = list(chain.from_iterable(sequences))
        self.size = len(positions)
        self.owners = np.repeat(
            np.arange(self.size), np.fromiter(map(len, positions), np.int64)
        )
        self.numbers = np.fromiter(
            map(features.get, chain.from_iterable(positions), repeat(len(features))),
            np.int64,
        )
        time_steps = np.fromiter(
            chain.from_iterable(range(len(seq)) for seq in sequences), np.int64
        )
        step_indices = np.split(
            np.argsort(time_steps, kind="stable"),
            np.cumsum(np.bincount(time_steps))[:-1],
        )
        self.firsts = step_indices[0]
        self.steps = step_indices[1:]
        self.later = np.flatnonzero(time_steps)

    def scores(self, weights: np.ndarray, start_scores: np.ndarray) -> np.ndarray:
        scores = _sum_by_group(self.owners, weights, self.numbers, self.size)
        scores[self.firsts] += start_scores
        return scores

    def gradient(
        self, weights: np.ndarray, transitions: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return expected minus observed feature and transition counts, using the forward-backward algorithm."""
        scores = self.scores(weights, transitions[-1])
        exp_trans = np.exp(transitions[:-1])
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = _normalize_rows(emissions)
        backward = np.ones_like(emissions)
        for indices in self.steps:
            forward[indices] = _normalize_rows(
                forward[indices - 1] @ exp_trans * emissions[indices]
            )
        for indices in reversed(self.steps):
            backward[indices - 1] = _normalize_rows(
                (backward[indices] * emissions[indices]) @ exp_trans.T
            )
        residuals = _normalize_rows(forward * backward) - targets
        alpha = forward[self.later - 1]
        weighted_beta = (backward * emissions)[self.later]
        totals = (alpha @ exp_trans * weighted_beta).sum(axis=1, keepdims=True)
        trans_grad = (
            exp_trans * (alpha.T @ (weighted_beta / totals))
            - targets[self.later - 1].T @ targets[self.later]
        )
        feature_grad = _sum_by_group(self.numbers, residuals, self.owners, len(weights))
        feature_grad[-1] = 0
        return np.vstack([feature_grad, trans_grad, residuals[self.firsts].sum(axis=0)])


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum ``values[rows]`` by ``groups``, returning one row for each of the ``n_groups`` groups."""
    return np.stack(
        [np.bincount(groups, column.take(rows), n_groups) for column in values.T],
        axis=1,
    ).astype(float)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
