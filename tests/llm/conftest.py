"""Fixtures for the vocabulary and for comparing results with SQL over the sample tables."""

from collections.abc import Callable

import duckdb
import pytest
from pyspark.sql import DataFrame

from oddsmill.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.corpus import assert_rows_equal


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def assert_matches_sql(sample_dir: str) -> Callable[[DataFrame, str], None]:
    conn = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")

    def compare(actual: DataFrame, sql: str) -> None:
        expected = conn.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())

    return compare
