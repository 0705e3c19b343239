"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. A single pass prunes documents with too few shared shingles to reach the threshold.
2. Each remaining distinct text becomes a node, and nodes are partitioned into tiles. A tile is
   one shard of the inverted index, small enough for a single task.
3. Prefix filtering: similar sets must overlap in their rarest shingles (their prefixes). A query
   is routed only to tiles containing one of its prefix shingles, where DivideSkip finds matches.

Grouping only needs edges that connect different components. Only a few nodes of a long posting
list are queried at first, followed by those still outside its largest component. A million
near-duplicates therefore cost a few searches instead of half a trillion pairs, with no loss of
connectivity.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksieve.llm.batches import Batches, map_batches, row_key, sanitize_text
from tracksieve.llm.components import connected_components, iter_spanning_edges
from tracksieve.llm.divide_skip import InvertedIndex
from tracksieve.llm.shards import iter_sorted_groups
from tracksieve.llm.shingles import count_shared_shingles, shingle_set, shingle_summary
from tracksieve.operators.groups import join_lookup
from tracksieve.sources.scratch import ScratchSpace, store

# Maximum nodes per tile. Tiles of long texts hold fewer nodes to stay within the shingle limit.
TILE_NODES = 64
TILE_SHINGLES = 2**20

# Nodes queried per long posting list in the first pass, and the multiplier for each later pass.
INITIAL_QUERY_NODES = 16
QUERY_NODE_GROWTH_FACTOR = 256

_EDGE_SCHEMA = pa.schema(
    [("node", pa.int64()), ("other", pa.int64()), ("jaccard", pa.float64())]
)
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for texts to match.

    ASCII letters are lowercased, and text is split on ASCII whitespace. A text shorter than
    ``words`` forms a single shingle. A text with no words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 1 to 100 percent"
            )


def _tile_id() -> Column:
    """Return a node's tile ID, which is the first node ID in that tile."""
    nodes_per_tile = f"greatest(1, least({TILE_NODES}, shiftright({TILE_SHINGLES}, int(ceil(log2(size))))))"
    return F.expr(f"node - node % {nodes_per_tile}")


def _iter_shingle_sets(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        shingles = (scalar.values.to_numpy() for scalar in batch["shingles"])
        yield from zip(
            batch["node"].to_pylist(), batch["size"].to_pylist(), shingles, strict=True
        )


def _search_tiles(
    threshold_percent: int, only_spanning: bool, batches: Batches
) -> Batches:
    """Index each tile in a partition, then probe it with the query rows sorted after it."""
    for _, is_query, group_batches in iter_sorted_groups(batches, "tile", "is_query"):
        if not is_query:
            nodes, sizes, shingle_sets = zip(
                *_iter_shingle_sets(group_batches), strict=True
            )
            index = InvertedIndex(shingle_sets, sizes, threshold_percent)
            continue
        edges = (
            (node, nodes[set_idx], overlap / (size + sizes[set_idx] - overlap))
            for node, size, shingles in _iter_shingle_sets(group_batches)
            for set_idx, overlap in index.similar(shingles, size)
            if nodes[set_idx] != node
        )
        edges = iter_spanning_edges(edges) if only_spanning else edges
        while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*edge_batch, strict=True)), schema=_EDGE_SCHEMA
            )


class _SimilarityIndex:
    """Similarity search index over a corpus, materialized in the given scratch space."""

    def __init__(
        self, documents: DataFrame, settings: SimilaritySettings, scratch: ScratchSpace
    ) -> None:
        self._scratch = scratch
        self._width = settings.words
        self._percent = settings.percent
        keyed_df = documents.select(
            row_key().alias("row_key"), "doc_id", sanitize_text().alias("text")
        )
        self.rows = scratch.store(
            keyed_df.withColumn(
                "set", shingle_summary(keyed_df.sparkSession, self._width)
            ).selectExpr(
                "row_key",
                "doc_id",
                "unhex(left(sha2(text, 256), 32)) AS text_key",
                "set.*",
            )
        )
        self.nodes = scratch.store(self._nodes(keyed_df))
        self._profiles = scratch.store(self._profile(keyed_df))

    def _nodes(self, keyed_df: DataFrame) -> DataFrame:
        """Assign a node ID to each distinct text with enough shared shingles.

        Sorting by MinHash gives near-duplicates nearby IDs.
        """
        owner_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("row_key"))
        total_shingles = self.rows.agg(F.sum("size")).first()[0] or 0
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key"
        )
        return (
            self.rows.withColumn("owner", owner_id)
            .join(
                count_shared_shingles(keyed_df, owner_id, self._width, total_shingles),
                "owner",
            )
            .filter(f"size > 0 AND 100 * shared >= {self._percent} * size")
            .groupBy("min_hash", "size", "text_key")
            .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
            .orderBy("min_hash", "size", "text_key")
            .withColumn("node", F.monotonically_increasing_id())
        )

    def _profile(self, keyed_df: DataFrame) -> DataFrame:
        """Return each node's shared ``shingles``, with the rarest ones as its ``prefix``."""
        node_keys_df = self.nodes.select("first.row_key", "node")
        shingle_sets_df = self._scratch.store(
            join_lookup(keyed_df, node_keys_df, "row_key")
            .filter("node IS NOT NULL")
            .dropDuplicates(["node"])
            .select(
                "node",
                shingle_set(keyed_df.sparkSession, self._width).alias("shingles"),
            )
        )
        postings_df = shingle_sets_df.selectExpr(
            "node", "size(shingles) AS size", "shingles"
        ).selectExpr("node", "size", "explode(shingles) AS shingle")
        doc_freq_df = (
            postings_df.groupBy("shingle")
            .agg(F.count("*").alias("length"))
            .filter("length > 1")
        )
        min_overlap = f"int(({self._percent} * bigint(size) + 99) DIV 100)"
        return (
            join_lookup(postings_df, doc_freq_df, "shingle", F.col("node"), "length")
            .filter("length IS NOT NULL")
            .groupBy("node", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("length", "shingle"))).alias(
                    "lists"
                )
            )
            .filter(f"size(lists) >= {min_overlap}")
            .select(
                "node",
                "size",
                _tile_id().alias("tile"),
                F.col("lists.shingle").alias("shingles"),
                F.expr(f"slice(lists, 1, size(lists) - {min_overlap} + 1)").alias(
                    "prefix"
                ),
                F.size("lists").alias("shared"),
            )
        )

    def prefixes(self) -> DataFrame:
        """Return one row per node and prefix shingle.

        ``reach`` is the length of the longest posting list in the node's prefix. ``room`` is the
        positional filter bound: the maximum size of a matching set if this is the rarest shingle
        the two share, since earlier shingles then cannot contribute to the overlap.
        """
        max_candidate_size = (
            f"{100 + self._percent} * bigint(shared - place) DIV {self._percent} - size"
        )
        return (
            self._profiles.withColumn("reach", F.expr("element_at(prefix, -1).length"))
            .selectExpr(
                "* EXCEPT (shingles, prefix)", "posexplode(prefix) AS (place, list)"
            )
            .selectExpr(
                "node",
                "size",
                "tile",
                "reach",
                "list.*",
                f"{max_candidate_size} AS room",
            )
        )

    def search(self, queries_df: DataFrame, only_spanning: bool = False) -> DataFrame:
        """Return all edges (``node``, ``other``, ``jaccard``) for the nodes in ``queries_df``.

        With ``only_spanning``, each tile omits edges between nodes it has already connected.
        """
        prefixes_df = self.prefixes()
        tile_bounds_df = prefixes_df.groupBy("shingle", "tile").agg(
            F.min("size").alias("least_size"), F.max("room").alias("most_room")
        )
        routes_df = self._scratch.store(
            prefixes_df.drop("tile")
            .join(queries_df, "node", "left_semi")
            .join(tile_bounds_df, "shingle")
            .filter("least_size <= room AND size <= most_room")
            .select("node", "tile")
            .distinct()
        )
        shingle_sets_df = self._profiles.select("tile", "node", "size", "shingles")
        query_counts_df = routes_df.groupBy("tile").agg(F.count("*").alias("visits"))
        build_df = (
            join_lookup(shingle_sets_df, query_counts_df, "tile")
            .filter("visits > 0")
            .drop("visits")
        )
        probe_df = shingle_sets_df.drop("tile").join(routes_df, "node")
        partitioned_df = (
            build_df.withColumn("is_query", F.lit(False))
            .unionByName(probe_df.withColumn("is_query", F.lit(True)))
            .repartition("tile")
            .sortWithinPartitions("tile", "is_query")
        )
        search_partition = partial(_search_tiles, self._percent, only_spanning)
        return map_batches(
            partitioned_df,
            search_partition,
            "node bigint, other bigint, jaccard double",
        )


def _find_bridge_candidates(pending_df: DataFrame, queries_per_list: int) -> DataFrame:
    """Return nodes that may still connect two components, flagging this pass's as ``searches``.

    ``pending_df`` holds the prefixes and ``root`` of nodes not yet queried. If two nodes on a
    posting list are in different components, at least one is outside the list's largest component,
    so querying all such nodes finds every missing connection. In addition to a random sample, each
    list's smallest text is queried early, since it has the most matches when a long passage is
    shared.
    """
    smallest_node = F.min(F.struct("size", "node")).alias("smallest")
    posting_stats_df = (
        pending_df.groupBy("shingle", "root")
        .agg(
            F.count("*").alias("members"),
            smallest_node,
            F.max("room").alias("most_room"),
        )
        .groupBy("shingle")
        .agg(
            F.max(F.struct("members", "root")).alias("largest"),
            F.sum("members").alias("members"),
            F.min("smallest").alias("smallest"),
            F.max("most_room").alias("most_room"),
        )
        .filter("largest.members < members")
    )
    should_query = F.expr(f"""
        bool_or(pmod(xxhash64(node), reach) < {queries_per_list}
                OR node = smallest.node AND 2 * length >= reach)""")
    return (
        join_lookup(pending_df, posting_stats_df, "shingle", F.col("node"), "members")
        .filter("root != largest.root AND smallest.size <= room AND size <= most_room")
        .groupBy("node")
        .agg(should_query.alias("searches"))
    )


def _with_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_component_roots(index: _SimilarityIndex, scratch: ScratchSpace) -> DataFrame:
    """Return the component ``root`` of every ``node`` with at least one edge."""
    roots_df = index.nodes.selectExpr("node", "node AS root").limit(0)
    pending_df = index.prefixes()
    queries_per_list = INITIAL_QUERY_NODES
    while True:
        candidates_df = scratch.store(
            _find_bridge_candidates(_with_roots(pending_df, roots_df), queries_per_list)
        )
        query_count, deferred_count = candidates_df.selectExpr(
            "count_if(searches)", "count_if(NOT searches)"
        ).first()
        queries_df = candidates_df.filter("searches").select("node")
        if query_count:
            edges_df = (
                index.search(queries_df, only_spanning=True)
                .select("node", "other")
                .union(roots_df)
            )
            roots_df = connected_components(edges_df, scratch)
        if not deferred_count:
            return roots_df
        pending_df = scratch.store(pending_df.join(queries_df, "node", "left_anti"))
        queries_per_list *= QUERY_NODE_GROWTH_FACTOR


def _assign_groups(documents: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each input row's key, ID and shingle count, along with its group assignment.

    For rows that map to a node, ``first`` is the canonical exact duplicate and ``leader`` is the
    group representative.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        index = _SimilarityIndex(documents, settings, scratch)
        nodes_df = _with_roots(index.nodes, _find_component_roots(index, scratch))
        groups_df = nodes_df.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("group_size")
        )
        text_groups_df = join_lookup(
            nodes_df, groups_df, "root", F.col("node"), "group_size"
        ).select("text_key", "copies", "first", "leader", "group_size")
        assignments_df = join_lookup(
            index.rows, text_groups_df, "text_key", F.xxhash64("row_key"), "copies"
        )
        return store(assignments_df.drop("text_key", "min_hash", "copies"), "groups")


def find_similar_groups(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per input row.

    The columns are ``doc_id``, ``n_shingles``, ``component_id``, ``group_size`` and ``copy_of``.
    ``component_id`` is the smallest ID in the row's connected component, including its own, and is
    null only if all IDs in the group are null. ``copy_of`` is likewise the smallest ID among rows
    with identical text. Duplicate rows are treated like any other exact duplicate. Each null or
    empty text forms a singleton group.
    """
    return _assign_groups(documents, settings).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(first.doc_id, doc_id) AS copy_of",
    )


def find_similar_pairs(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id``, ``other_id``, ``jaccard``.

    Each text is identified by its ``copy_of`` ID from ``find_similar_groups``. Unlike that
    function, the output grows quadratically with the size of the largest near-duplicate group.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        index = _SimilarityIndex(documents, settings, scratch)
        pairs_df = (
            index.search(index.nodes)
            .join(index.nodes.select("node", "first"), "node")
            .join(index.nodes.selectExpr("node AS other", "first AS second"), "other")
            .filter("first < second")
            .selectExpr("first.doc_id", "second.doc_id AS other_id", "jaccard")
        )
        return store(pairs_df, "pairs")


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns.

    Ties on ID are broken by a hash of the text, and duplicate rows are reduced to one. Texts with
    no words belong to no group and are always kept.
    """
    dedup_flags_df = (
        _assign_groups(documents, settings)
        .filter("group_size > 1")
        .groupBy("row_key", F.expr("row_key = leader.row_key AS leads"))
        .agg(F.count("*").alias("repeats"))
    )
    keyed_df = documents.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    flagged_df = join_lookup(keyed_df, dedup_flags_df, "row_key")
    deduped_leaders_df = flagged_df.filter("leads AND repeats > 1").dropDuplicates(
        ["row_key"]
    )
    return (
        flagged_df.filter("leads IS NULL OR leads AND repeats = 1")
        .union(deduped_leaders_df)
        .select("row.*")
    )
