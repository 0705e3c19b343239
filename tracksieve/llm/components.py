"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksieve.sources.scratch import ScratchSpace


def iter_spanning_edges(edges: Iterable[tuple]) -> Iterator[tuple]:
    """Yield a spanning forest of one task's edges using union-find.

    The first two values of each edge are its endpoints. Edges whose endpoints are already
    connected by earlier edges are skipped.
    """
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge[:2]))
        if low != high:
            parents[high] = low
            yield edge


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("node != other")
        .selectExpr("greatest(node, other) AS high", "least(node, other) AS low")
        .distinct()
    )


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each endpoint of the ``node``-``other`` edges to ``root``, its component's smallest node.

    Each iteration makes a node's smallest neighbor its parent. Edges to that parent are redirected
    to the grandparent (pointer jumping), and all other edges move to their endpoints' parents.
    This halves long chains and converges when every component is a star. Each iteration is
    materialized, so both join inputs are plain table scans and Spark can split the skewed
    partition of a very large component.
    """
    canonical_df = scratch.store(_canonicalize_edges(edges_df))
    while True:
        parents_df = scratch.store(
            canonical_df.selectExpr("stack(2, high, low, low, low) AS (node, root)")
            .groupBy("node")
            .agg(F.min("root").alias("root"), F.count("*").alias("degree"))
        )
        if parents_df.filter("root < node AND degree > 1").isEmpty():
            return parents_df.drop("degree")
        rewired_df = (
            canonical_df.join(
                parents_df.selectExpr("node AS high", "root AS parent"), "high"
            )
            .join(parents_df.selectExpr("node AS low", "root AS other"), "low")
            .selectExpr("if(low = parent, high, parent) AS node", "other")
        )
        canonical_df = scratch.store(_canonicalize_edges(rewired_df))
