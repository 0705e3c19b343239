"""Distances between the rows of small matrices, for use inside tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Few enough that a block of distances stays in the processor's cache.
_PAIRS_AT_ONCE = 2**16
# Far more than the share of the squared lengths that a product of two vectors can be off by.
_ROUNDING = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of one or more equally long lists, as a matrix with a row for each."""
    whole = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return whole.flatten().to_numpy().reshape(len(whole), -1)


def _squared_distances(points: np.ndarray, axes: Iterable[np.ndarray]) -> np.ndarray:
    """Squared distances to others, given axis by axis: the same for all points, or a row each."""
    return sum((own[:, None] - axis) ** 2 for own, axis in zip(points.T, axes))


def _top_k_indices(points: np.ndarray, axes: np.ndarray, count: int) -> np.ndarray:
    """Per point, the places of the ``count`` nearest others, in no order.

    A matrix product ranks them quickly but loses digits. Wherever that could change who is among
    the nearest, the differences are taken one by one.
    """
    places = np.tile(np.arange(count, dtype=np.int32), (len(points), 1))
    if count == axes.shape[1]:
        return places
    moved = points - axes[:, 0]
    others = axes - axes[:, :1]
    lengths, doubled = (others**2).sum(0), -2 * others
    doubt = _ROUNDING * ((moved**2).sum(1) + lengths.max()) + np.finfo(float).tiny
    step = max(1, _PAIRS_AT_ONCE // len(lengths))
    for start in range(0, len(points), step):
        rows = slice(start, start + step)
        rough = moved[rows] @ doubled + lengths
        chosen = np.argpartition(rough, count)[:, : count + 1]
        edge = np.take_along_axis(rough, chosen, 1)
        unsure = ~(edge[:, count] - edge[:, :count].max(1) > doubt[rows])
        if unsure.any():
            exact = _squared_distances(points[rows][unsure], axes)
            chosen[unsure] = np.argpartition(exact, count - 1)[:, : count + 1]
        places[rows] = chosen[:, :count]
    return places


def nearest(
    points: np.ndarray, others: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per point, the places of its ``count`` nearest others and their distances, nearest first.

    Differences are taken one by one, so close points lose no digits and equal ones are 0 apart.
    """
    axes = np.ascontiguousarray(others.T)
    with np.errstate(over="ignore", invalid="ignore"):
        places = _top_k_indices(points, axes, min(count, len(others)))
        squares = _squared_distances(points, (axis[places] for axis in axes))
    order = np.argsort(squares, kind="stable")
    return np.take_along_axis(places, order, 1), np.sqrt(
        np.take_along_axis(squares, order, 1)
    )


def _group_indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    """The places at which each label occurs, in ascending order."""
    order = np.argsort(labels, kind="stable")
    names, starts = np.unique(labels[order], return_index=True)
    return dict(zip(names.tolist(), np.split(order, starts[1:])))


def nearest_in_cells(
    points: np.ndarray,
    visits: pa.ListArray,
    others: np.ndarray,
    homes: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``nearest``, among the others whose cell in ``homes`` is one that the point ``visits``.

    Equal distances go by place. A list that stays short is padded with the place ``len(others)``.
    """
    places = np.full((len(points), count), len(others))
    distances = np.full(places.shape, np.inf)
    visitors = visits.value_parent_indices().to_numpy()
    residents = _group_indices_by_label(homes)
    for cell, entries in _group_indices_by_label(visits.flatten().to_numpy()).items():
        if cell not in residents:
            continue
        rows = visitors[entries]
        found, apart = nearest(points[rows], others[residents[cell]], count)
        better = apart[:, 0] <= distances[rows, -1]
        rows = rows[better]
        found = np.hstack([places[rows], residents[cell][found[better]]])
        apart = np.hstack([distances[rows], apart[better]])
        best = np.lexsort((found, apart))[:, :count]
        places[rows] = np.take_along_axis(found, best, 1)
        distances[rows] = np.take_along_axis(apart, best, 1)
    return places, distances


def to_list_array(values: pa.Array, length: int) -> pa.Array:
    """Cut a column into lists of one length."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, np.int32), values
    )


def fit_kmeans_centers(points: np.ndarray, count: int, passes: int = 5) -> np.ndarray:
    """Up to ``count`` k-means centers, starting from the first points."""
    centers = points[:count]
    for _ in range(passes):
        homes = nearest(points, centers, 1)[0].ravel()
        sizes = np.bincount(homes)
        means = [np.bincount(homes, axis / sizes[homes]) for axis in points.T]
        centers = np.column_stack(means)[sizes > 0]
    return centers
