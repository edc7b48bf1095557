"""Test pivot-based top-k search against brute-force scoring of all pairs."""

import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from oddsmill.llm import pivot_search, queries
from oddsmill.llm.pivot_search import PivotTable, quantize, top_k_by_inner_product
from tests.llm.corpus import assert_rows_equal, make_df


def make_vectors_df(spark, rows):
    return quantize(
        make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    )


def clamp_to_long(value: int) -> int:
    return min(max(value, -(2**63)), 2**63 - 1)


def reference_top_k(rows: list[tuple], k: int) -> list[tuple]:
    valid_vectors = {
        vec_id: [clamp_to_long(math.floor(1024 * float(np.float32(x)))) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id, query in valid_vectors.items():
        scores = [
            (-clamp_to_long(sum(a * b for a, b in zip(query, v))), i)
            for i, v in valid_vectors.items()
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return results


def test_sample_embeddings_match_sql(spark, sample_dir, assert_matches_sql):
    result_df = queries.exact_top_k(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_matches_sql(result_df, queries.TOP_K_INNER_PRODUCTS_SQL)


@pytest.mark.parametrize("huge", [[], [[3e38, -3e38], [1e7, 1e7], [-1e7, 1e15]]])
def test_edge_case_vectors_and_ties(spark, huge):
    rng = np.random.default_rng(0)
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [-1e-9],
        [1.0] * 7,
    ]
    vectors += (
        huge + [[0.5, 0.5]] * 100 + rng.integers(-3, 4, (200, 2)).astype(float).tolist()
    )
    vectors += rng.normal(size=(500, 2)).tolist()
    rows = list(enumerate(vectors))
    rows += [(None, [9.0, 9.0]), *rows[110:130] * 12]
    vectors_df = make_vectors_df(spark, rows)
    result_df = top_k_by_inner_product(
        vectors_df, vectors_df, pivot_sample=50, queries_per_block=300
    )
    assert_rows_equal(result_df, reference_top_k(rows, 10))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_candidates(spark, count):
    rows = [(i, [i - 1.0]) for i in range(count)]
    vectors_df = make_vectors_df(spark, rows)
    assert_rows_equal(
        top_k_by_inner_product(vectors_df, vectors_df), reference_top_k(rows, 10)
    )


def test_pivot_bounds_prune_most_candidates_in_low_rank_data():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(5000, 4)) @ rng.normal(size=(4, 64)) * 100).astype(
        np.int64
    )
    distances = np.linalg.norm(vectors[:32, None] - vectors, axis=2).astype(np.float32)
    table = PivotTable(
        np.arange(5000), vectors, np.square(vectors).sum(axis=1) * 1.0, distances
    )
    for query_index in range(100, 120):
        ids, _, num_scored = table.best(table, query_index, 10)
        ranked_ids = np.argsort(-vectors @ vectors[query_index], kind="stable")
        assert ids.tolist() == ranked_ids[ranked_ids != query_index][:10].tolist()
        assert num_scored < 500


def test_reusing_score_thresholds_across_blocks_prunes_most_scoring(monkeypatch):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(100, 16)) * 300
    vectors = (
        centroids[np.arange(8000) % 100] + rng.normal(size=(8000, 16)) * 20
    ).astype(int)
    arrow_vectors = pa.array(vectors.tolist())
    distances = pivot_search._pivot_distances(arrow_vectors, vectors[:32].astype(float))
    table = pa.table(
        {"vec_id": np.arange(8000), "vector": arrow_vectors, "distances": distances}
    )
    mock_store = Mock(
        **{"fetch.return_value": table[:20].append_column("floor", [[-(2**63)] * 20])}
    )
    scored_counts, original_best = [], PivotTable.best

    def spy_best(*args):
        result = original_best(*args)
        scored_counts[-1] += result[2]
        return result

    monkeypatch.setattr(PivotTable, "best", spy_best)
    monkeypatch.setattr(pivot_search, "_CANDIDATE_BLOCK_BYTES", 1)
    for num_cached_blocks in (0, 1):
        monkeypatch.setattr(
            pivot_search, "_BLOCKS_WITH_RAISED_FLOORS", num_cached_blocks
        )
        scored_counts.append(0)
        result = pa.Table.from_batches(
            pivot_search._search_candidates(mock_store, 1, 10, table.to_batches(500))
        )
        rows = result.sort_by(
            [("score", "descending"), ("vec_id", "ascending")]
        ).to_pylist()
        for query_id in range(20):
            ranked_ids = np.argsort(-vectors @ vectors[query_id], kind="stable")
            neighbor_ids = [
                row["vec_id"] for row in rows if row["query_id"] == query_id
            ]
            assert neighbor_ids[:10] == ranked_ids[ranked_ids != query_id][:10].tolist()
    assert scored_counts[1] < scored_counts[0] / 2
