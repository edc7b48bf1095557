"""Exact top-k inner-product search with a table of pivot distances (Micó, Oncina and Vidal, 1994).

By the triangle inequality, |d(q, p) - d(x, p)| is a lower bound on d(q, x) for every pivot p. The
largest of these gives an upper bound on the score, because 2 q·x = |q|² + |x|² - d(q, x)².
Candidates are scored in descending order of that bound until it falls below the k-th best score.

Candidates stay in their partitions, and each task fetches the queries one block at a time. Each
query has a pruning threshold (the `floor` column), initialized to its k-th best score in a sample.
A task raises the threshold as it processes successive candidate blocks. Only those of a block's
top k results that meet the threshold are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    floor,
    forall,
    lit,
    pmod,
    transform,
    xxhash64,
)

from oddsmill.llm.batches import Batches, list_array
from oddsmill.llm.sampling import bounded_sample
from oddsmill.llm.shelf import PartitionStore, check_store_access, write_scratch_store
from oddsmill.operators.frames import ensure_min_parallelism
from oddsmill.session import materialize

QUERIES_PER_BLOCK = 4096
_CANDIDATE_BLOCK_BYTES = 1 << 24
_INITIAL_STEP_SIZE = 32
# Caps the per-task threshold cache. Later query blocks restart from their initial thresholds each time.
_BLOCKS_WITH_RAISED_FLOORS = 4096
_DISTANCES_SCHEMA = "vec_id long, vector array<long>, distances array<float>"
# Distances are stored as float32. Bounds are relaxed by this fraction, well above the rounding error.
_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, which is `embedding` multiplied by `scale` and rounded down.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return embeddings.where(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    pivots: int = 32,
    pivot_sample: int = 2048,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` candidates for each query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must have the format returned by `quantize`. A query never matches its own id. Ties
    are broken by the smaller vec_id, and duplicate rows count once. Shorter vectors are zero-padded.
    Scores are clamped to the range of a long. The result is empty if either input is empty. Pivots
    and initial thresholds come from at most `pivot_sample` rows and only affect performance.
    """
    check_store_access(candidates.sparkSession)
    sample = (
        bounded_sample(candidates, "vec_id", pivot_sample).toArrow().sort_by("vec_id")
    )
    pivot_vectors = _farthest_first_traversal(
        _to_padded_matrix(sample["vector"]).astype(float), pivots
    )
    indexed_candidates = materialize(
        _with_pivot_distances(ensure_min_parallelism(candidates), pivot_vectors),
        "pivot-table",
    )

    # Deduplicate so that a repeated query cannot inflate a block that tasks must hold in memory.
    queries = queries.select("vec_id", "vector").distinct()
    num_blocks = math.ceil(queries.count() / queries_per_block)
    block_id = pmod(xxhash64("vec_id", "vector"), lit(max(num_blocks, 1)))
    sample_table = PivotTable.of(
        sample.append_column(
            "distances", _pivot_distances(sample["vector"], pivot_vectors)
        )
    )
    bounded_queries = _with_score_lower_bounds(
        _with_pivot_distances(queries, pivot_vectors), sample_table, k
    )
    query_blocks = bounded_queries.withColumn("block", block_id).repartition("block")
    matches = ensure_min_parallelism(indexed_candidates).mapInArrow(
        partial(
            _search_candidates,
            write_scratch_store(query_blocks, "block", "queries"),
            num_blocks,
            k,
        ),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.select(
            "query_id", dense_rank().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
        .distinct()
    )


@dataclass(frozen=True)
class PivotTable:
    """Vectors with their ids, squared norms and pivot distances (one row per pivot)."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, distinct: bool = True) -> "PivotTable":
        """Build a table from `vec_id`, `vector` and `distances` columns, deduplicating if `distinct`."""
        ids = rows["vec_id"].to_numpy()
        vectors = _to_padded_matrix(rows["vector"])
        selection = slice(None)
        if distinct and len(np.unique(ids)) < len(ids):
            selection = np.unique(
                np.column_stack([ids, vectors]), axis=0, return_index=True
            )[1]
        squared_norms = np.square(vectors[selection], dtype=float).sum(axis=1)
        return cls(
            ids[selection],
            vectors[selection],
            squared_norms,
            _to_padded_matrix(rows["distances"])[selection].T.copy(),
        )

    def search(
        self, queries: "PivotTable", k: int, thresholds: np.ndarray
    ) -> pa.RecordBatch:
        """Return each query's top `k`, raising its entry in `thresholds` to its k-th best score in place."""
        ids, scores = [], []
        for row in range(len(queries.ids)):
            top_ids, top_scores, _ = self.best(queries, row, k, thresholds[row])
            thresholds[row] = top_scores[k - 1 :].max(initial=thresholds[row])
            ids.append(top_ids)
            scores.append(top_scores)
        return pa.record_batch(
            {
                "query_id": np.repeat(queries.ids, [len(matches) for matches in ids]),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    def ceilings(self, squared_norm: float, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's score for a query with these pivot distances."""
        min_distances = (
            np.abs(self.distances - distances[:, None])
            .max(axis=0, initial=0)
            .astype(float)
        )
        min_distances = np.maximum(
            min_distances * (1 - _TOLERANCE) - _TOLERANCE * distances.max(initial=0), 0
        )
        return np.maximum(
            (
                (squared_norm + self.squares) * (1 + _TOLERANCE)
                - min_distances * min_distances
            )
            / 2,
            _INT64_INFO.min,
        )

    def best(
        self, queries: "PivotTable", row: int, k: int, threshold: int = _INT64_INFO.min
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return one query's top `k` ids and scores at or above `threshold`, and the number of vectors scored."""
        upper_bounds = self.ceilings(queries.squares[row], queries.distances[:, row])
        order = np.flatnonzero(
            (upper_bounds >= threshold) & (self.ids != queries.ids[row])
        )
        order = order[np.argsort(-upper_bounds[order])]
        query = queries.vectors[row, : self.vectors.shape[1]]
        if queries.squares[row] * self.squares.max(initial=0) >= 2.0**124:
            query = query.astype(object)
        ids = scores = np.empty(0, np.int64)
        num_scored = 0
        while num_scored < len(order) and (
            len(ids) < k or upper_bounds[order[num_scored]] >= scores[-1]
        ):
            batch = order[num_scored : 2 * num_scored + _INITIAL_STEP_SIZE]
            batch_scores = self.vectors.take(batch, axis=0)[:, : len(query)] @ query
            batch_scores = np.clip(
                batch_scores, _INT64_INFO.min, _INT64_INFO.max
            ).astype(np.int64)
            qualifies = batch_scores >= (scores[-1] if len(ids) == k else threshold)
            ids = np.r_[ids, self.ids[batch[qualifies]]]
            scores = np.r_[scores, batch_scores[qualifies]]
            top_k = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            num_scored = num_scored + len(batch)
        return ids, scores, num_scored


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix


def _farthest_first_traversal(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` points, each time taking the one farthest from those already selected."""
    selected = []
    min_distances = np.full(len(points), np.inf)
    while len(selected) < count and min_distances.max(initial=0) > 0:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[selected[-1]], axis=1)
        )
    return points[selected]


def _pivot_distances(lists: pa.Array | pa.ChunkedArray, pivots: np.ndarray) -> pa.Array:
    vectors = _to_padded_matrix(lists, pivots.shape[1]).astype(float)
    distances = np.empty((len(vectors), len(pivots)), np.float32)
    for column, pivot in enumerate(pivots):
        padded = np.pad(pivot, (0, vectors.shape[1] - len(pivot)))
        distances[:, column] = np.linalg.norm(vectors - padded, axis=1)
    return list_array(distances.ravel(), np.arange(len(vectors) + 1) * len(pivots))


def _with_pivot_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def append_distances(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "distances", _pivot_distances(batch["vector"], pivots)
            )

    return rows.select("vec_id", "vector").mapInArrow(
        append_distances, _DISTANCES_SCHEMA
    )


def _with_score_lower_bounds(
    queries: DataFrame, sample_table: PivotTable, k: int
) -> DataFrame:
    """Add each query's k-th best score in `sample_table`, a lower bound on its final k-th best score."""

    def append_thresholds(batches: Batches) -> Batches:
        for batch in batches:
            query_table = PivotTable.of(batch, distinct=False)
            thresholds = np.full(len(batch), _INT64_INFO.min)
            sample_table.search(query_table, k, thresholds)
            yield batch.append_column("floor", pa.array(thresholds))

    return queries.mapInArrow(append_thresholds, f"{_DISTANCES_SCHEMA}, floor long")


def _candidate_blocks(batches: Batches) -> Iterator[PivotTable]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _CANDIDATE_BLOCK_BYTES:
            yield PivotTable.of(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield PivotTable.of(pa.Table.from_batches(buffer))


def _search_candidates(
    shelf: PartitionStore, blocks: int, k: int, batches: Batches
) -> Batches:
    threshold_cache = {}
    for candidates in _candidate_blocks(batches):
        for block_id in range(blocks):
            if len(rows := shelf.fetch(block_id)):
                queries = PivotTable.of(rows, distinct=False)
                thresholds = (
                    threshold_cache[block_id]
                    if block_id in threshold_cache
                    else rows["floor"].to_numpy().copy()
                )
                yield candidates.search(queries, k, thresholds)
                if block_id < _BLOCKS_WITH_RAISED_FLOORS:
                    threshold_cache[block_id] = thresholds
