"""Test that every query has a well-defined result when all non-ID columns are null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsmill.llm import queries

ROWS = 50
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
EXPECTED_LAST_ROWS = {
    queries.simhash_near_dedup: (49, "0" * 16, 0),
    queries.exact_dedup: (49, 0, ROWS, False, EMPTY_SHA256),
    queries.warc_round_trip: (49, 0, EMPTY_SHA256, "response", None),
    queries.language_id: (49, False, "und", 0.0),
    queries.quality_classifier: (49, False, 0.5, 0),
    queries.sentencepiece_round_trip: (49, [], 0, True),
    queries.best_fit_packing: (49, 0, 1, 0, 512, 49),
    queries.suffix_array_dedup: (49, 0, 0, 0, EMPTY_SHA256),
    queries.token_counts: (49, 0),
    queries.line_dedup: (49, 1, 0, EMPTY_SHA256),
}


@pytest.fixture(scope="module")
def null_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("nulls")
    for table_name in ("documents", "pages", "embeddings", "labels"):
        schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
        rows = [{schema.names[0]: row_id} for row_id in range(ROWS)]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_LAST_ROWS)
def test_returns_one_row_per_null_input_row(spark, null_dir, query):
    rows = sorted(map(tuple, query(spark, null_dir).collect()))
    assert (len(rows), rows[-1]) == (ROWS, EXPECTED_LAST_ROWS[query])


def test_top_k_returns_no_rows_for_null_vectors(spark, null_dir):
    assert queries.exact_top_k(spark, null_dir).collect() == []
