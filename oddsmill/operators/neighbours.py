"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree recursively splits the space into cells with equal numbers of points. Each query point
first searches its own cell, which gives an upper bound on the distance to its neighbours, and then
only the other cells within that radius. Spark distributes the search over coarse cells, and each
task repeats the procedure locally with finer cells.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from oddsmill.operators.frames import union_by_name, get_shuffle_partitions
from oddsmill.operators.ranking import top_per_key
from oddsmill.operators.skew import salted_join, salt_skewed_keys
from oddsmill.schemas import LONG, schema
from oddsmill.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_CELL_POINTS = 1_000
MAX_CELL_POINTS = 200_000
# At most 2^16 cells are fitted to a sample of at most 2^20 points, regardless of table size.
_MAX_DEPTH = 16
_SAMPLE_POINTS = 2**20
_SAMPLES_PER_CELL = 128
_INNER_CELL_POINTS = 256
_DISTANCE_BATCH_SIZE = 100_000
_QUERY_BATCH_SIZE = 50_000
_MAX_DOMINANT_OWNERS = 20
# Jitter points by up to 1e-12 for cell assignment so that duplicates cannot skew one cell.
_JITTER_SCALE = 1e-12 / 2**31


@dataclass(frozen=True)
class Cells:
    """A k-d tree in heap layout: node n has children 2n (below its threshold) and 2n + 1."""

    depth: int
    axis: np.ndarray
    threshold: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "Cells":
        """Build the tree by splitting each node at the median of its highest-variance axis."""
        axis = np.zeros(2**depth, int)
        threshold = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axis[node] = node_points.var(axis=0).argmax()
                threshold[node] = np.median(node_points[:, axis[node]])
            is_above = node_points[:, axis[node]] >= threshold[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
        return cls(depth, axis, threshold)

    def holding(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (
                points[point_idx, self.axis[node]] >= self.threshold[node]
            )
        return node

    def others_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point indices, cell IDs) for cells within each point's radius, except its own."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        axis_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            split_offset = points[point_idx, self.axis[node]] - self.threshold[node]
            far_offsets = axis_offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axis[node]] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radius[point_idx]
            near_child = 2 * node + (split_offset >= 0)
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            axis_offsets = np.concatenate([axis_offsets, far_offsets[crosses_split]])
        return point_idx[len(points) :], node[len(points) :]


def _prune_colocated_points(
    points: pd.DataFrame, coord_cols: list[str], k: int
) -> pd.DataFrame:
    """Keep `2 * k` points per location, enough for any query as no owner has over `k` there."""
    return points.sort_values("id").groupby(coord_cols, sort=False).head(2 * k)


def _search_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, coord_cols: list[str], k: int
) -> pd.DataFrame:
    """Return each query's `k` nearest candidates with a different owner within its `radius`."""
    query_coords = queries[coord_cols].to_numpy()
    candidate_coords = candidates[coord_cols].to_numpy()
    owners = pd.factorize(pd.concat([queries["owner"], candidates["owner"]]))[0]
    query_owners = owners[: len(queries)]
    candidate_owners = owners[len(queries) :]
    radius = queries["radius"].to_numpy()
    cells = Cells.fit(
        candidate_coords, (len(candidate_coords) // _INNER_CELL_POINTS).bit_length()
    )
    candidates_by_cell = candidates.groupby(cells.holding(candidate_coords)).indices
    query_sq_norms = (query_coords**2).sum(axis=1)
    candidate_sq_norms = (candidate_coords**2).sum(axis=1)
    best_sq_dists = np.full((len(queries), k), np.inf)
    best_idx = np.zeros(best_sq_dists.shape, int)

    def update_nearest(batch_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        sq_dists = (
            -2 * query_coords[batch_idx] @ candidate_coords[candidate_idx].T
            + candidate_sq_norms[candidate_idx]
        )
        sq_dists += query_sq_norms[batch_idx, None]
        sq_dists[query_owners[batch_idx, None] == candidate_owners[candidate_idx]] = (
            np.inf
        )
        has_closer = sq_dists.min(axis=1, initial=np.inf) < best_sq_dists[
            batch_idx
        ].max(axis=1)
        batch_idx = batch_idx[has_closer]
        sq_dists = np.abs(sq_dists[has_closer])
        merged_sq_dists = np.hstack([best_sq_dists[batch_idx], sq_dists])
        merged_idx = np.hstack(
            [best_idx[batch_idx], np.broadcast_to(candidate_idx, sq_dists.shape)]
        )
        nearest = np.argpartition(merged_sq_dists, k - 1, axis=1)[:, :k]
        best_sq_dists[batch_idx] = np.take_along_axis(merged_sq_dists, nearest, axis=1)
        best_idx[batch_idx] = np.take_along_axis(merged_idx, nearest, axis=1)

    def scan_cells(query_idx: np.ndarray, cell_ids: np.ndarray) -> None:
        for cell_id, positions in (
            pd.Series(query_idx).groupby(cell_ids).indices.items()
        ):
            candidate_idx = candidates_by_cell.get(cell_id, query_idx[:0])
            num_batches = (
                len(positions) * len(candidate_idx) // _DISTANCE_BATCH_SIZE + 1
            )
            for batch_idx in np.array_split(query_idx[positions], num_batches):
                update_nearest(batch_idx, candidate_idx)

    for batch_idx in np.array_split(
        np.arange(len(query_coords)), len(query_coords) // _QUERY_BATCH_SIZE + 1
    ):
        scan_cells(batch_idx, cells.holding(query_coords[batch_idx]))
        search_radius = np.minimum(
            radius[batch_idx], np.sqrt(best_sq_dists[batch_idx].max(axis=1))
        )
        point_idx, cell_ids = cells.others_within(
            query_coords[batch_idx], search_radius
        )
        scan_cells(batch_idx[point_idx], cell_ids)

    # The matrix product is fast but loses precision, so recompute the few distances returned.
    row_idx, col_idx = np.nonzero(np.isfinite(best_sq_dists))
    neighbour_idx = best_idx[row_idx, col_idx]
    distance = np.linalg.norm(
        query_coords[row_idx] - candidate_coords[neighbour_idx], axis=1
    )
    pairs = {
        "site": queries["id"].to_numpy()[row_idx],
        "neighbour_id": candidates["id"].to_numpy()[neighbour_idx],
        "distance": distance,
    }
    return pd.DataFrame(pairs)[distance < radius[row_idx]]


def _partitioning_coordinates(
    points: pd.DataFrame, coord_cols: list[str]
) -> np.ndarray:
    """Return the jittered coordinates used for cell assignment."""
    return points[coord_cols].to_numpy(float) + points[["nudge"]].to_numpy(float)


def _fit_cells(points: DataFrame, coord_cols: list[str], min_cell_points: int) -> Cells:
    num_points = points.count()
    num_partitions = get_shuffle_partitions(points)
    target_cells = max(
        min(4 * num_partitions, num_points / min_cell_points),
        num_points / MAX_CELL_POINTS,
        1,
    )
    depth = min(math.ceil(math.log2(target_cells)), _MAX_DEPTH)
    sample_size = min(_SAMPLES_PER_CELL * 2**depth, _SAMPLE_POINTS)
    sample = (
        points.select(*coord_cols, "nudge")
        .sample(sample_size / max(num_points, sample_size), seed=0)
        .toArrow()
    )
    return Cells.fit(_partitioning_coordinates(sample.to_pandas(), coord_cols), depth)


def _assign_to_cells(
    points: DataFrame, cells: Cells, coord_cols: list[str], abroad: bool = False
) -> DataFrame:
    """Add each point's `cell`, or with `abroad`, emit it once per other cell within `radius`."""

    def assign_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if abroad:
                point_idx, cell_ids = cells.others_within(
                    _partitioning_coordinates(batch, coord_cols),
                    batch["radius"].to_numpy(),
                )
                yield batch.iloc[point_idx].assign(cell=cell_ids)
            else:
                yield batch.assign(
                    cell=cells.holding(_partitioning_coordinates(batch, coord_cols))
                )

    return points.mapInPandas(assign_batches, schema(points.schema, cell=LONG)).drop(
        "nudge", "copy"
    )


def _search_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    cells: Cells,
    coord_cols: list[str],
    k: int,
    handle_skew: bool = False,
) -> DataFrame:
    """Return (site, neighbour_id, distance) rows that include each query's `k` nearest points."""
    assigned_candidates = _assign_to_cells(candidates, cells, coord_cols)
    num_partitions = get_shuffle_partitions(candidates)

    def run_search(query_df: DataFrame) -> DataFrame:
        candidate_df, key = assigned_candidates, ["cell"]
        if handle_skew:
            query_df = materialize(query_df, "visitors")
            query_df, candidate_df, key = salt_skewed_keys(
                query_df, assigned_candidates, key, salt="id"
            )
        # The search is CPU-heavy per byte, so partitions must not be coalesced by size.
        query_df, candidate_df = (
            df.repartition(num_partitions, *key).groupBy(key)
            for df in (query_df, candidate_df)
        )
        return query_df.cogroup(candidate_df).applyInPandas(
            lambda query_pdf, candidate_pdf: _search_cell(
                query_pdf,
                _prune_colocated_points(candidate_pdf, coord_cols, k),
                coord_cols,
                k,
            ),
            "site long, neighbour_id long, distance double",
        )

    same_cell_pairs = run_search(
        _assign_to_cells(queries.withColumn("radius", lit(math.inf)), cells, coord_cols)
    )
    same_cell_pairs = materialize(same_cell_pairs, "nearby-points")
    radii = same_cell_pairs.groupBy(col("site").alias("id")).agg(
        when(count("*") == k, F.max("distance")).alias("radius")
    )
    bounded_queries = queries.join(radii, "id", "left").fillna({"radius": math.inf})
    return same_cell_pairs.union(
        run_search(_assign_to_cells(bounded_queries, cells, coord_cols, abroad=True))
    )


def nearest_neighbours(
    points: DataFrame,
    coord_cols: list[str],
    k: int,
    min_cell_points: int = MIN_CELL_POINTS,
) -> DataFrame:
    """Find each point's `k` nearest neighbours among the points with a different owner.

    `points` must have a unique `id`, an `owner` and the `coord_cols`, all non-null. The result has
    columns (id, place, neighbour_id, distance).
    """
    # Points with the same owner and coordinates have the same neighbours, so only the first is
    # queried. No search can return more than `k` of them, so the rest are dropped as candidates.
    site_cols = ("owner", *coord_cols)
    candidates = top_per_key(points, site_cols, ["id"], k, place="copy")
    candidates = materialize(
        candidates.withColumn("nudge", F.hash("id") * _JITTER_SCALE), "points"
    )
    is_query = col("copy") == 1

    # An owner that fills whole cells would find no neighbours in them, so its points are searched
    # separately against those of all other owners.
    dominance_threshold = max(
        candidates.count() / _MAX_DOMINANT_OWNERS, min_cell_points / 2
    )
    owner_counts = candidates.groupBy("owner").count()
    dominant_owners = [
        row.owner
        for row in owner_counts.where(col("count") > dominance_threshold).collect()
    ]
    searches = [(~col("owner").isin(dominant_owners), candidates, False)] + [
        (col("owner") == owner, candidates.where(col("owner") != owner), True)
        for owner in dominant_owners
    ]
    pair_dfs = []
    for owner_filter, search_space, handle_skew in searches:
        cells = _fit_cells(search_space, coord_cols, min_cell_points)
        queries = candidates.where(is_query & owner_filter)
        pair_dfs.append(
            _search_neighbours(queries, search_space, cells, coord_cols, k, handle_skew)
        )

    nearest = top_per_key(
        union_by_name(*pair_dfs), ["site"], ["distance", "neighbour_id"], k
    )
    sites = candidates.where(is_query).select(col("id").alias("site"), *site_cols)
    point_sites = salted_join(points, sites, site_cols, salt="id").select("id", "site")
    return salted_join(
        materialize(point_sites, "sites"), nearest, ["site"], salt="id"
    ).select("id", "place", "neighbour_id", "distance")
