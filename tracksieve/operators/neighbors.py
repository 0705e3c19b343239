"""Approximate nearest-neighbor search for the liked tracks most similar to each track.

Liked tracks are indexed into k-means cells (an IVF index), and each query track probes only its
nearest cells. The number of probes is tuned on the data: a brute-force search over a sample of
tracks gives the exact neighbors, and enough cells are probed to reach the target recall.
Only the two samples and the centroids are collected to the driver, and all three are bounded.

Tracks are searched in batches (waves), each of which frees its shuffle files before the next.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksieve.functions import vectors
from tracksieve.functions.sql_text import quoted
from tracksieve.operators.groups import top_n_per_group
from tracksieve.schema import feature_columns
from tracksieve.session import materialize, create_small_dataframe
from tracksieve.sources.scratch import ScratchSpace, store

log = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(vectors)

_RESULT_SCHEMA = """track_id string, rank_no int, similar_track_id string, distance double,
             engagement_score double"""
_NEIGHBORS_SCHEMA = """track_id string,
    found array<struct<distance: double, similar_track_id: string, engagement_score: double>>"""
_TILE_KEY = ("region", "shard", "block")
_SAMPLES_PER_CELL = 16
# Each batch rescans the tracks and candidates, so the batch count must not grow with the data.
_MAX_WAVES = 16


@dataclass(frozen=True)
class SearchSettings:
    """Neighbors per track, target recall and size limits for the search.

    Recall is measured by brute force on ``trial_tracks`` sampled tracks. One task compares at most
    about ``tile_rows`` tracks with ``region_rows`` candidates, however skewed the cells are.
    A batch has about ``wave_rows`` tracks, or a fixed fraction of a very large table.
    """

    count: int = 10
    recall: float = 0.99
    trial_tracks: int = 1_000
    max_cells: int = 16_384
    tile_rows: int = 20_000
    wave_rows: int = 400_000

    @property
    def region_rows(self) -> int:
        """Candidates per tile. Four candidates use about as much memory as one neighbor list."""
        return 4 * self.tile_rows


def _sample_vectors(points: DataFrame, total_rows: int, sample_size: int) -> np.ndarray:
    """Return the vectors of the tracks with the lowest id hashes, regardless of partitioning."""
    unit_hash = F.xxhash64("track_id") / 2.0**64 + 0.5
    prefiltered = points.filter(unit_hash <= (2 * sample_size + 100) / total_rows)
    return vectors.as_matrix(
        prefiltered.orderBy(unit_hash)
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )


def _nearest_cells(
    spark: SparkSession, cells: np.ndarray, centroids: np.ndarray, k: int
) -> Column:
    """Return a column of the ``k`` given cells whose centroids are nearest to ``vector``."""
    broadcast_cells = spark.sparkContext.broadcast(
        (cells.astype(np.int32), centroids[cells])
    )

    @F.arrow_udf("array<int>")
    def assign_cells(vector: pa.Array) -> pa.Array:
        cell_ids, cell_centroids = broadcast_cells.value
        indices, _ = vectors.nearest(vectors.as_matrix(vector), cell_centroids, k)
        return vectors.to_list_array(
            pa.array(cell_ids[indices].ravel()), indices.shape[1]
        )

    return assign_cells("vector")


def _exact_neighbor_cells(queries: np.ndarray, index: DataFrame, k: int) -> pa.Table:
    """Return the ``cell`` of the ``k`` exact nearest neighbors of each query (``trial_no``)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, distances = vectors.nearest(
                queries, vectors.as_matrix(batch["vector"]), k
            )
            yield pa.record_batch(
                {
                    "trial_no": np.arange(len(queries)).repeat(indices.shape[1]),
                    "cell": batch["cell"].take(indices.ravel()),
                    "distance": distances.ravel(),
                }
            )

    schema = "trial_no bigint, cell int, distance double"
    neighbors = index.select("cell", "vector").mapInArrow(search, schema)
    return top_n_per_group(neighbors, ["trial_no"], ["distance", "cell"], k).toArrow()


def _tune_num_probes(
    queries: np.ndarray,
    index: DataFrame,
    centroids: np.ndarray,
    cell_sizes: dict[int, int],
    settings: SearchSettings,
) -> int:
    """Return how many cells to probe to reach the target recall and fill every neighbor list."""
    cells = np.array(sorted(cell_sizes))
    ground_truth = _exact_neighbor_cells(queries, index, settings.count + 1)
    cell_ranks = (
        np.argsort(vectors.nearest(queries, centroids[cells], len(cells))[0]) + 1
    )
    probes_needed = cell_ranks[
        ground_truth["trial_no"].to_numpy(),
        np.searchsorted(cells, ground_truth["cell"].to_numpy()),
    ]
    min_probes = (
        np.searchsorted(np.cumsum(sorted(cell_sizes.values())), settings.count + 1) + 1
    )
    num_probes = int(
        max(np.quantile(probes_needed, settings.recall, method="higher"), min_probes)
    )
    log.info(
        "%d of %d cells give a recall of %.3f",
        num_probes,
        len(cells),
        np.mean(probes_needed <= num_probes),
    )
    return num_probes


def _group_cells_into_regions(
    centroids: np.ndarray, cell_sizes: dict[int, int], max_rows: int
) -> list[list[int]]:
    """Group nearby cells into regions with at most ``max_rows`` candidates or a single cell."""
    total_rows = sum(cell_sizes.values())
    if total_rows <= max_rows or len(cell_sizes) == 1:
        return [sorted(cell_sizes)]
    split_axis = centroids[sorted(cell_sizes)].std(0).argmax()
    cells = sorted(cell_sizes, key=lambda cell: (centroids[cell, split_axis], cell))
    midpoint = max(
        1,
        np.searchsorted(
            np.cumsum([cell_sizes[cell] for cell in cells]), total_rows / 2
        ),
    )
    halves = (
        {cell: cell_sizes[cell] for cell in half}
        for half in (cells[:midpoint], cells[midpoint:])
    )
    return [
        region
        for half in halves
        for region in _group_cells_into_regions(centroids, half, max_rows)
    ]


def _search_tiles(
    queries: DataFrame,
    index: DataFrame,
    regions: list[list[int]],
    cell_sizes: dict[int, int],
    settings: SearchSettings,
) -> DataFrame:
    """Return the nearest candidates in a track's probed ``cells`` as ``found``, for each tile.

    A region's query tracks are split into blocks and, if it is one oversized cell, its candidates
    into shards. Each (shard, block) pair is a tile. Tracks and their neighbor lists are therefore
    shuffled per region, not per cell. One extra neighbor is kept, as a liked track matches itself.
    """
    k = settings.count + 1

    def search(tracks: pa.Table, candidates: pa.Table) -> pa.Table:
        if not tracks.num_rows or not candidates.num_rows:
            tracks = tracks.slice(0, 0)
            indices = np.empty((0, 1), int)
            distances = np.empty((0, 1))
        else:
            candidates = candidates.sort_by("similar_track_id")
            indices, distances = vectors.nearest_in_cells(
                vectors.as_matrix(tracks["vector"]),
                tracks["cells"].combine_chunks(),
                vectors.as_matrix(candidates["similar_vector"]),
                candidates["cell"].to_numpy(),
                k,
            )
        is_valid = indices < candidates.num_rows
        matches = candidates.select(["similar_track_id", "engagement_score"]).take(
            indices[is_valid]
        )
        neighbors = pa.StructArray.from_arrays(
            [
                pa.array(distances[is_valid]),
                *(column.combine_chunks() for column in matches.columns),
            ],
            ["distance", *matches.column_names],
        )
        neighbor_lists = pa.ListArray.from_arrays(
            np.r_[0, is_valid.sum(1).cumsum()].astype(np.int32), neighbors
        )
        return pa.table({"track_id": tracks["track_id"], "found": neighbor_lists})

    region_by_cell = {
        cell: region for region, cells in enumerate(regions) for cell in cells
    }
    region_lookup = f"array({', '.join(str(region_by_cell.get(cell, -1)) for cell in range(max(region_by_cell) + 1))})"
    region_queries = queries.selectExpr(
        "*",
        f"explode(array_distinct(transform(cells, cell -> {region_lookup}[cell]))) AS region",
    )
    tile_counts = (
        (
            region,
            math.ceil(sum(map(cell_sizes.get, regions[region])) / settings.region_rows),
            math.ceil(num_queries / settings.tile_rows),
        )
        for region, num_queries in region_queries.groupBy("region").count().collect()
    )
    tiling = create_small_dataframe(
        index.sparkSession, tile_counts, "region int, shards int, blocks int"
    )
    tracks = region_queries.join(F.broadcast(tiling), "region").selectExpr(
        "region",
        "track_id",
        "vector",
        f"filter(cells, cell -> {region_lookup}[cell] = region) AS cells",
        "int(pmod(xxhash64(track_id), blocks)) AS block",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    index_with_region = index.selectExpr("*", f"{region_lookup}[cell] AS region")
    candidates = index_with_region.join(F.broadcast(tiling), "region").selectExpr(
        "region",
        "cell",
        "similar_track_id",
        "engagement_score",
        "vector AS similar_vector",
        "int(pmod(xxhash64(similar_track_id), shards)) AS shard",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    return (
        tracks.groupBy(*_TILE_KEY)
        .cogroup(candidates.groupBy(*_TILE_KEY))
        .applyInArrow(search, _NEIGHBORS_SCHEMA)
    )


def _merge_neighbors(tile_results: DataFrame, k: int) -> DataFrame:
    """Merge each track's ``found`` lists into its ``k`` nearest neighbors, excluding itself."""
    without_self = "filter(found, one -> NOT one.similar_track_id <=> track_id)"
    return (
        tile_results.groupBy("track_id")
        .agg(F.flatten(F.collect_list("found")).alias("found"))
        .selectExpr("track_id", f"slice(sort_array({without_self}), 1, {k}) AS found")
    )


def find_nearest_liked_tracks(
    handoff: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find each track's nearest other liked tracks by Euclidean ``distance`` over the features.

    The search is approximate, but every neighbor list is full and every distance exact. ``rank_no``
    orders by distance, then id. Tracks with identical features stay separate, at distance 0. The
    result is empty if no track is liked. Ids must be unique and features finite, as in any handoff.
    """
    spark = handoff.sparkSession
    features_sql = ", ".join(
        f"double({quoted(name)})" for name in feature_columns(handoff)
    )
    points = handoff.selectExpr(
        "track_id", "liked", "engagement_score", f"array({features_sql}) vector"
    )
    # Ties break by id, so only the first few candidates with identical features can be returned.
    top_per_vector = top_n_per_group(
        points.filter("liked = 1"), ["vector"], ["track_id"], settings.count + 1
    )
    candidates = materialize(top_per_vector.drop("liked", "rank_no"))
    if not (num_candidates := candidates.count()):
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)

    # This cell count roughly balances the cost of finding a track's cells and of searching them.
    num_cells = min(math.ceil(2 * math.sqrt(num_candidates)), settings.max_cells)
    training_sample = _sample_vectors(
        candidates, num_candidates, num_cells * _SAMPLES_PER_CELL
    )
    centroids = vectors.fit_kmeans_centers(training_sample, num_cells)
    assigned_cell = _nearest_cells(spark, np.arange(len(centroids)), centroids, 1)[0]
    index = materialize(
        candidates.withColumn("cell", assigned_cell).withColumnRenamed(
            "track_id", "similar_track_id"
        )
    )
    cell_sizes = dict(index.groupBy("cell").count().collect())

    num_tracks = points.count()
    sample_queries = _sample_vectors(points, num_tracks, settings.trial_tracks)
    num_probes = _tune_num_probes(
        sample_queries, index, centroids, cell_sizes, settings
    )
    probe_cells = _nearest_cells(
        spark, np.array(sorted(cell_sizes)), centroids, num_probes
    )
    regions = _group_cells_into_regions(centroids, cell_sizes, settings.region_rows)
    num_batches = min(math.ceil(num_tracks / settings.wave_rows), _MAX_WAVES)

    def search_batch(batch_no: int) -> DataFrame:
        batch = points.filter(f"pmod(hash(track_id), {num_batches}) = {batch_no}")
        with ScratchSpace(spark) as scratch:
            queries = scratch.store(
                batch.select("track_id", "vector", probe_cells.alias("cells"))
            )
            tile_results = _search_tiles(queries, index, regions, cell_sizes, settings)
            return store(
                _merge_neighbors(tile_results, settings.count), "similar-tracks"
            )

    return (
        reduce(DataFrame.union, map(search_batch, range(num_batches)))
        .selectExpr("track_id", "posexplode(found)")
        .selectExpr(
            "track_id",
            "pos + 1 AS rank_no",
            "col.similar_track_id",
            "col.distance",
            "col.engagement_score",
        )
    )
