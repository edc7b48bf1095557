"""Tests that each query with a SQL definition returns the same result as that SQL."""

import pytest

from oddsmill.queries import all_queries
from oddsmill.queries.definitions import load_sql_definitions
from tests.comparison import assert_matches_sql, assert_shape

QUERIES = all_queries()
SQL_DEFINITIONS = load_sql_definitions()
ORDERED_QUERIES = ("nfl_board", "mlb_board", "player_stats_listing", "top_players")
EMPTY_INPUT_ROW_COUNTS = {
    "init_tables": 12,
    "view_summary": 10,
    "measure_stability": 15,
}


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, SQL_DEFINITIONS[name], name in ORDERED_QUERIES, query=name
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    rows = result_df.collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert_shape(name, result_df, rows)
