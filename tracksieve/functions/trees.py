"""Vectorized batch inference for gradient-boosted trees, for use inside Spark tasks.

Hundreds of trees do not fit in the CPU cache, so scoring one row at a time is memory-bound.
Instead, the whole batch is evaluated against one tree at a time.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Tree(NamedTuple):
    """A tree stored as per-node arrays, root first. A node's left child is at ``right - 1``.

    A leaf is its own right child and has a NaN threshold, so rows that reach it stay there.
    """

    inputs: np.ndarray
    thresholds: np.ndarray
    right: np.ndarray
    values: np.ndarray
    depth: int


def parse_tree(description: str, weight: float) -> Tree:
    """Parse a regression tree from Spark ML's ``toDebugString``, which keeps full precision."""
    nodes = _NODE.findall(description)
    if len(nodes) != 2 * description.count("If (") + 1:
        raise ValueError("not the description of one tree that splits at thresholds")
    features = np.zeros(len(nodes), np.intp)
    right = np.arange(len(nodes))
    thresholds = np.full(len(nodes), np.nan)
    values = np.zeros(len(nodes))
    stack, last_idx, depth = [(0, 0)], 0, 0
    for feature, threshold, value in nodes:
        idx, level = stack.pop()
        if value:
            values[idx], depth = weight * float(value), max(depth, level)
        else:
            last_idx += 2
            features[idx], thresholds[idx], right[idx] = (
                int(feature),
                float(threshold),
                last_idx,
            )
            stack += [(last_idx, level + 1), (last_idx - 1, level + 1)]
    return Tree(features, thresholds, right, values, depth)


def iter_tree_contributions(
    trees: Sequence[Tree], features: np.ndarray
) -> Iterator[np.ndarray]:
    """For each tree, yield the weighted leaf value for every row of ``features``."""
    flat_features = features.ravel()
    row_offsets = np.arange(len(features)) * features.shape[1]
    for tree in trees:
        nodes = np.zeros(len(features), np.intp)
        for _ in range(tree.depth):
            goes_left = (
                flat_features[row_offsets + tree.inputs[nodes]]
                <= tree.thresholds[nodes]
            )
            nodes = tree.right[nodes] - goes_left
        yield tree.values[nodes]
