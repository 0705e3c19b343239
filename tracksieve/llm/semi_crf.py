"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into labelled segments. A segment is either a single non-entity token or
one of the given candidates, which has span-level features. The score of a segmentation is the sum
of its candidates' feature weights and its label transition weights. Entity length is bounded, so
dynamic programming evaluates all boundaries and entity types in linear time.

The recursions are vectorized over a batch of short sequences, one time step at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

OUTSIDE_LABEL = 0
NUM_FEATURE_BUCKETS = 2**18

_NEG_INF = -1e9


@dataclass(frozen=True)
class Lattice:
    """A batch of concatenated sequences and their candidate segments.

    Each candidate has the position of its ``last`` token, an ``extent`` (token count minus one,
    less than ``longest``), and a row of ``features``, each an index below ``NUM_FEATURE_BUCKETS``.
    """

    sequence_lengths: np.ndarray
    longest: int
    last: np.ndarray
    extent: np.ndarray
    features: np.ndarray

    @cached_property
    def finals(self) -> np.ndarray:
        """The position of each sequence's last token."""
        return np.cumsum(self.sequence_lengths) - 1

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Token positions grouped by time step: all first tokens, all second tokens, and so on."""
        lengths = self.sequence_lengths
        starts = self.finals - lengths + 1
        return [starts[lengths > step] + step for step in range(lengths.max(initial=0))]


def _logsumexp(scores: np.ndarray, axis: int) -> np.ndarray:
    max_score = scores.max(axis, keepdims=True)
    return max_score.squeeze(axis) + np.log(
        np.exp(np.maximum(scores - max_score, -60)).sum(axis)
    )


@dataclass(frozen=True)
class SemiCrf:
    """A model with feature ``weights`` per entity label (from 1) and ``transitions`` for all labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def _segment_scores(self, lattice: Lattice) -> np.ndarray:
        """Return scores indexed by last token, extent and label, end-padded with ``_NEG_INF``."""
        shape = lattice.sequence_lengths.sum() + lattice.longest, lattice.longest
        scores = np.full((*shape, len(self.transitions)), _NEG_INF, np.float32)
        scores[: -lattice.longest, 0, OUTSIDE_LABEL] = 0
        candidate_scores = sum(self.weights[column] for column in lattice.features.T)
        scores[lattice.last, lattice.extent, 1:] = candidate_scores
        return scores

    def _forward(
        self, lattice: Lattice, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores by position and label, before a segment starts and after one ends."""
        alpha_start, alpha_end = np.zeros(
            (2, len(scores), len(self.transitions)), np.float32
        )
        extents = np.arange(lattice.longest)
        for step, positions in enumerate(lattice.steps):
            if step:
                alpha_start[positions] = reduce_fn(
                    alpha_end[positions - 1, :, None] + self.transitions, 1
                )
            alpha_end[positions] = reduce_fn(
                alpha_start[positions[:, None] - extents] + scores[positions], 1
            )
        return alpha_start, alpha_end

    def decode(self, lattice: Lattice) -> np.ndarray:
        """Viterbi-decode each sequence and return entities as (first token, last token, label) rows."""
        scores = self._segment_scores(lattice)
        alpha_start, alpha_end = self._forward(lattice, scores, np.max)
        positions = lattice.finals
        sequence_starts = lattice.finals - lattice.sequence_lengths + 1
        labels = alpha_end[positions].argmax(1)
        extents = np.arange(lattice.longest)
        entities = [np.zeros((0, 3), np.int64)]
        while len(positions):
            extent_scores = alpha_start[positions[:, None] - extents, labels[:, None]]
            extent_scores += scores[positions, :, labels]
            segment_starts = positions - extent_scores.argmax(1)
            entities.append(
                np.column_stack([segment_starts, positions, labels])[
                    labels != OUTSIDE_LABEL
                ]
            )
            is_active = segment_starts > sequence_starts
            positions = segment_starts[is_active] - 1
            sequence_starts = sequence_starts[is_active]
            labels = (
                alpha_end[positions] + self.transitions.T[labels[is_active]]
            ).argmax(1)
        return np.concatenate(entities)

    def expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's marginals by entity label, and the expected transition counts."""
        scores = self._segment_scores(lattice)
        alpha_start, alpha_end = self._forward(lattice, scores, _logsumexp)
        log_z = _logsumexp(alpha_end[lattice.finals], 1).repeat(
            lattice.sequence_lengths
        )
        beta = np.zeros_like(alpha_end)
        transition_counts = np.zeros_like(self.transitions)
        extents = np.arange(lattice.longest)
        for positions in reversed(lattice.steps[1:]):
            ends = positions[:, None] + extents
            suffix_scores = (
                self.transitions
                + _logsumexp(scores[ends, extents] + beta[ends], 1)[:, None]
            )
            beta[positions - 1] = _logsumexp(suffix_scores, 2)
            prefix_scores = alpha_end[positions - 1] - log_z[positions, None]
            transition_counts += np.exp(prefix_scores[:, :, None] + suffix_scores).sum(
                0
            )
        last, extent = lattice.last, lattice.extent
        log_marginals = (
            alpha_start[last - extent]
            + scores[last, extent]
            + beta[last]
            - log_z[last, None]
        )
        return np.exp(log_marginals[:, 1:]), transition_counts

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Lattice, np.ndarray]],
        num_entity_labels: int,
        epochs: int,
        learning_rate: float = 0.4,
    ) -> Self:
        """Maximize the conditional likelihood with AdaGrad.

        Each lattice is paired with its candidates' gold labels, ``OUTSIDE_LABEL`` for non-entities.
        """
        model = cls(
            np.zeros((NUM_FEATURE_BUCKETS, num_entity_labels), np.float32),
            np.zeros((num_entity_labels + 1,) * 2, np.float32),
        )
        weight_sq_sum = np.ones_like(model.weights)
        transition_sq_sum = np.ones_like(model.transitions)
        for lattice, gold_labels in [*batches] * epochs:
            residuals, transition_grad = model.expectations(lattice)
            residuals[gold_labels > 0, gold_labels[gold_labels > 0] - 1] -= 1
            np.subtract.at(transition_grad, _gold_transitions(lattice, gold_labels), 1)
            transition_sq_sum += transition_grad**2
            model.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_sq_sum)
            )

            has_residual = np.abs(residuals).max(1) > 1e-5
            buckets, inverse = np.unique(
                lattice.features[has_residual], return_inverse=True
            )
            feature_residuals = residuals[has_residual].repeat(
                lattice.features.shape[1], axis=0
            )
            weight_grad = np.column_stack(
                [np.bincount(inverse.ravel(), column) for column in feature_residuals.T]
            )
            weight_sq_sum[buckets] += weight_grad**2
            model.weights[buckets] -= (
                learning_rate * weight_grad / np.sqrt(weight_sq_sum[buckets])
            )
        return model


def _gold_transitions(
    lattice: Lattice, gold_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels before and after each boundary in the gold segmentation."""
    token_labels = np.full(lattice.sequence_lengths.sum(), OUTSIDE_LABEL)
    is_boundary = np.ones(len(token_labels), bool)
    is_boundary[lattice.finals] = False
    for candidate in np.flatnonzero(gold_labels):
        first = lattice.last[candidate] - lattice.extent[candidate]
        last = lattice.last[candidate]
        token_labels[first : last + 1], is_boundary[first:last] = (
            gold_labels[candidate],
            False,
        )
    boundaries = np.flatnonzero(is_boundary)
    return token_labels[boundaries], token_labels[boundaries + 1]
