"""Tests that ranking sorts a bounded number of rows per task for any file layout. All data is synthetic."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from types import ModuleType
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from oddsmill.plans import board, market, movement, refresh, teams
from oddsmill.queries import all_queries
from oddsmill.queries.inputs import read_table
from oddsmill.store.catalog import init_tables
from tests.tables import utc_timestamp, settings, write_tables

QUERIES = all_queries()
NUM_SNAPSHOTS = 60_000
ROWS_PER_SORT = 3_000
MAX_PARTITION_ROWS = 6 * ROWS_PER_SORT
NUM_GAMES = 100


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write a single row group with tied timestamps, nulls and one skewed game holding half the snapshots."""
    matchup = {"sport": "NFL", "home_team": "Foxes", "away_team": "Owls"}
    odds = [
        {
            "id": n,
            "sport": "NFL",
            "game_id": f"game {n // 2 % NUM_GAMES if n % 2 else 0}",
            "provider": "Book" if n % 7 else None,
            "over_under": 40.5 + n % 11 if n % 3 else None,
            "moneyline_home": -110 - n % 50,
            "moneyline_away": 100 + n % 40,
            "updated_at": utc_timestamp(seconds=n % 97),
        }
        for n in range(NUM_SNAPSHOTS)
    ]
    games = [matchup | {"game_id": f"game {n}"} for n in range(NUM_GAMES)]
    return write_tables(tmp_path_factory.mktemp("history"), games=games, odds=odds)


def get_max_partition_size(df: DataFrame) -> int:
    return max(
        partition["count"]
        for partition in df.groupBy(spark_partition_id()).count().collect()
    )


@contextmanager
def sorting_few_rows(spark, module: ModuleType, ranking: str) -> Iterator[None]:
    """Lower the sort limit and assert that `ranking` receives at most `MAX_PARTITION_ROWS` rows per partition."""
    with (
        settings(spark, {"spark.oddsmill.sortRows": str(ROWS_PER_SORT)}),
        patch.object(module, ranking, wraps=getattr(module, ranking)) as ranking_spy,
    ):
        yield
        assert (
            get_max_partition_size(ranking_spy.call_args.args[0]) <= MAX_PARTITION_ROWS
        )


def assert_same_result_with_small_sorts(
    spark, module, ranking: str, run_query: Callable[[], DataFrame]
) -> None:
    expected_rows = Counter(run_query().collect())
    with sorting_few_rows(spark, module, ranking):
        assert expected_rows and Counter(run_query().collect()) == expected_rows


@pytest.mark.parametrize("by_provider", [False, True])
def test_last_snapshots_bound_sort_size_on_large_row_group(
    spark, history_dir, by_provider
):
    def run_query() -> DataFrame:
        return QUERIES["last_snapshots"](spark, history_dir, 3, by_provider)

    assert_same_result_with_small_sorts(spark, movement, "top_per_key", run_query)


def test_history_without_skew_is_shuffled_once(spark, history_dir):
    odds_df = read_table(spark, history_dir, "odds").where(col("game_id") != "game 0")
    with sorting_few_rows(spark, movement, "top_per_key"):
        latest_df = movement.last_snapshots(odds_df)
        assert (
            latest_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert latest_df.count() == 2 * (NUM_GAMES - 1)


def test_sort_size_stays_bounded_with_few_shuffle_partitions(spark, history_dir):
    repartitioned_df = read_table(spark, history_dir, "odds").repartition(10, "id")
    with (
        settings(spark, {"spark.sql.shuffle.partitions": "1"}),
        sorting_few_rows(spark, movement, "top_per_key"),
    ):
        assert movement.last_snapshots(repartitioned_df).count() == 2 * NUM_GAMES
        unskewed_df = movement.top_per_key.call_args.args[0].where(
            col("game_id") != "game 0"
        )
        assert (
            unskewed_df.select("game_id", spark_partition_id()).distinct().count()
            == NUM_GAMES - 1
        )


@pytest.mark.parametrize(
    ("name", "module"),
    [
        ("latest_odds", board),
        ("nfl_board", board),
        ("daily_boards", board),
        ("best_prices", market),
    ],
)
def test_latest_snapshot_queries_bound_sort_size_on_large_row_group(
    spark, history_dir, name, module
):
    def run_query() -> DataFrame:
        return QUERIES[name](spark, history_dir)

    assert_same_result_with_small_sorts(spark, module, "last_per_key", run_query)


def test_last_priced_games_bound_sort_size_on_large_row_group(spark, history_dir):
    games_df, odds_df = (
        read_table(spark, history_dir, name) for name in ("games", "odds")
    )
    assert_same_result_with_small_sorts(
        spark, teams, "last_per_key", lambda: teams.last_priced_games(games_df, odds_df)
    )


def test_current_lines_bound_sort_size_on_high_volume_day(spark, history_dir, tmp_path):
    store = init_tables(spark, str(tmp_path), start_from=history_dir)
    assert_same_result_with_small_sorts(
        spark, refresh, "last_per_key", lambda: refresh.current_lines(store)
    )


def test_skewed_game_has_one_latest_snapshot_with_ties_broken_by_highest_id(
    spark, history_dir
):
    with sorting_few_rows(spark, board, "last_per_key"):
        latest_rows = QUERIES["latest_odds"](spark, history_dir).collect()
    expected_id = max(range(0, NUM_SNAPSHOTS, 2), key=lambda n: (n % 97, n))
    assert [row.id for row in latest_rows if row.game_id == "game 0"] == [expected_id]
