"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002), and a landmark-based SVM.

Two words are similar if they share subsequences of ``SUBSEQUENCE_LENGTH`` characters. Each
character skipped inside an occurrence multiplies its weight by ``DECAY``, so an inserted letter
weakens a match but does not break it. Word boundary markers are treated as ordinary characters.
Kernel values are normalized.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd

from tracksieve.llm.arrays import to_code_points

SUBSEQUENCE_LENGTH = 3
DECAY = 0.7

_SUBSEQUENCE_BATCH_SIZE = 2**16
_LANDMARK_BATCH_SIZE = 128
_NEWTON_STEPS = 12


def _batch_words_by_length(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of equal-length words as indices and code points with boundary markers."""
    indices_by_length = defaultdict(list)
    for index, word in enumerate(words):
        indices_by_length[len(word) + 2].append(index)
    for length, indices in indices_by_length.items():
        if length >= SUBSEQUENCE_LENGTH:
            batch_size = (
                _SUBSEQUENCE_BATCH_SIZE // len(_enumerate_subsequences(length)[1]) + 1
            )
            for start in range(0, len(indices), batch_size):
                batch_indices = indices[start : start + batch_size]
                marked_text = "".join(f"^{words[index]}$" for index in batch_indices)
                yield np.array(batch_indices), to_code_points(marked_text).reshape(
                    -1, length
                )


@cache
def _enumerate_subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all combinations of ``SUBSEQUENCE_LENGTH`` string positions, and their decay weights."""
    positions = np.array(list(combinations(range(length), SUBSEQUENCE_LENGTH)))
    return positions, DECAY ** (
        positions[:, -1] - positions[:, 0] + 1 - SUBSEQUENCE_LENGTH
    )


def _subsequences(code_points: np.ndarray) -> np.ndarray:
    """Hash each word's subsequence at every combination of positions."""
    positions, _ = _enumerate_subsequences(code_points.shape[1])
    weighted = code_points.astype(np.uint64)
    hashes = 0
    for column in positions.T:
        weighted = weighted * np.uint64(0x9E3779B97F4A7C15)
        hashes = hashes + weighted[:, column]
    return hashes


def _kernel_norms(code_points: np.ndarray) -> np.ndarray:
    """Compute the square root of each word's self-kernel with the standard dynamic program."""
    distance = np.subtract.outer(*[np.arange(code_points.shape[1])] * 2)
    gap_decay = np.where(distance > 0, DECAY ** (distance - 1.0), 0)
    suffix_scores = matches = (
        code_points[:, :, None] == code_points[:, None, :]
    ).astype(float)
    for _ in range(SUBSEQUENCE_LENGTH - 1):
        suffix_scores = matches * (gap_decay @ suffix_scores @ gap_decay.T)
    return np.sqrt(suffix_scores.sum(axis=(1, 2)))


@dataclass(frozen=True)
class KernelMachine:
    """A weighted sum of landmark kernels, collapsed into one weight per subsequence."""

    subsequences: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the decision value for each word."""
        margins = np.full(len(words), self.bias)
        weights = np.append(self.weights, 0)
        for indices, code_points in _batch_words_by_length(words):
            hashes = _subsequences(code_points)
            matched_weights = weights[
                self.subsequences.get_indexer(hashes.ravel())
            ].reshape(hashes.shape)
            margins[indices] += (
                matched_weights
                @ _enumerate_subsequences(code_points.shape[1])[1]
                / _kernel_norms(code_points)
            )
        return margins


class Landmarks:
    """Landmark words that span a Nystroem approximation of the kernel's feature space."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = list(words)
        frames = [
            pd.DataFrame({"hash": np.uint64([]), "landmark": np.int64([]), "value": []})
        ]
        for indices, code_points in _batch_words_by_length(self.words):
            values = (
                _enumerate_subsequences(code_points.shape[1])[1]
                / _kernel_norms(code_points)[:, None]
            )
            hashes = _subsequences(code_points).ravel()
            landmark_ids = indices.repeat(values.shape[1])
            frames.append(
                pd.DataFrame(
                    dict(hash=hashes, landmark=landmark_ids, value=values.ravel())
                )
            )
        table = pd.concat(frames).groupby(["hash", "landmark"], as_index=False).sum()
        self._rows, self._subsequences = pd.factorize(table["hash"])
        self._owners = table["landmark"].to_numpy()
        self._values = table["value"].to_numpy()

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between the words and the landmarks."""
        kernel = np.zeros((len(words), len(self.words)), np.float32)
        sparse_features = []
        for indices, code_points in _batch_words_by_length(words):
            hashes = _subsequences(code_points)
            rows = self._subsequences.get_indexer(hashes.ravel()).reshape(hashes.shape)
            values = (
                _enumerate_subsequences(code_points.shape[1])[1]
                / _kernel_norms(code_points)[:, None]
            )
            for index, word_rows, weights in zip(
                indices, rows, values.astype(np.float32), strict=True
            ):
                sparse_features.append(
                    (index, word_rows[word_rows >= 0], weights[word_rows >= 0])
                )
        for start in range(0, len(self.words), _LANDMARK_BATCH_SIZE):
            columns = kernel[:, start : start + _LANDMARK_BATCH_SIZE]
            in_batch = (self._owners >= start) & (
                self._owners < start + _LANDMARK_BATCH_SIZE
            )
            used_rows = np.unique(self._rows[in_batch])
            # Row 0 of the table stays zero, for subsequences that occur only in other landmark batches.
            row_map = np.zeros(len(self._subsequences), np.int64)
            row_map[used_rows] = np.arange(len(used_rows)) + 1
            table = np.zeros((len(used_rows) + 1, columns.shape[1]), np.float32)
            table[row_map[self._rows[in_batch]], self._owners[in_batch] - start] = (
                self._values[in_batch]
            )
            for index, word_rows, weights in sparse_features:
                columns[index] = weights @ table[row_map[word_rows]]
        return kernel

    def machine(self, coefficients: np.ndarray, bias: float) -> KernelMachine:
        """Build a ``KernelMachine`` from one coefficient per landmark."""
        weights = np.bincount(self._rows, self._values * coefficients[self._owners])
        return KernelMachine(self._subsequences, weights, float(bias))

    def fit_svm(
        self,
        words: Sequence[str],
        signed_labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> KernelMachine:
        """Fit an SVM with squared hinge loss, solved in the primal with Newton's method.

        Whitening with the landmarks' Gram matrix gives features whose dot products approximate
        the kernel, so a linear model on those features acts as a kernel machine.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        is_significant = eigenvalues > 1e-4
        whitening = (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)
        features = np.pad(
            self.kernel(words) @ whitening, [(0, 0), (0, 1)], constant_values=1
        )
        is_support = np.ones(len(words), bool)
        for _ in range(_NEWTON_STEPS):
            sqrt_weights = np.sqrt(sample_weights[is_support]).astype(np.float32)
            support_features = features[is_support] * sqrt_weights[:, None]
            hessian = np.eye(features.shape[1]) + support_features.T @ support_features
            targets = (signed_labels[is_support] * sqrt_weights).astype(np.float32)
            solution = np.linalg.solve(hessian, targets @ support_features)
            margins = features @ solution.astype(np.float32)
            was_support = is_support
            is_support = signed_labels * margins < 1
            if np.array_equal(is_support, was_support) or not is_support.any():
                break
        return self.machine(whitening @ solution[:-1], solution[-1])
