"""Tests that scan partition size bounds each task's sort, even with few cores. All data is synthetic."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from oddsmill.queries import all_queries
from oddsmill.queries.inputs import read_tables
from oddsmill.sources.tables import table_path
from oddsmill.store.catalog import init_tables
from oddsmill.store.exports import export_tables, import_exports
from tests.tables import make_arrow_table, utc_timestamp, settings, write_tables

QUERIES = all_queries()
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
GAME = {"sport": "NFL", "game_id": "Owls@Foxes"}
NUM_SNAPSHOTS = 1_000


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write one game with 40 MB of snapshots in a single file and return the data directory."""
    tables_dir = write_tables(tmp_path_factory.mktemp("history"), games=[GAME])
    rows = [
        GAME
        | {"id": n, "provider": "p" * 40_000, "updated_at": utc_timestamp(seconds=n)}
        for n in range(NUM_SNAPSHOTS)
    ]
    write_options = {
        "compression": "none",
        "use_dictionary": False,
        "row_group_size": 25,
    }
    pq.write_table(
        make_arrow_table("odds", rows), table_path(tables_dir, "odds"), **write_options
    )
    return tables_dir


@pytest.fixture(autouse=True)
def as_on_one_core(spark) -> Iterator[None]:
    single_core_conf = {
        "spark.sql.files.minPartitionNum": "1",
        MAX_PARTITION_BYTES_KEY: "128m",
    }
    with settings(spark, single_core_conf | {"spark.sql.adaptive.enabled": "false"}):
        yield


def count_max_scan_tasks(df: DataFrame) -> int:
    """Return the number of tasks in the plan's largest scan."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return max(
        scans.apply(i).inputRDD().getNumPartitions() for i in range(scans.size())
    )


def test_daily_boards_use_small_scan_partitions(spark, history_dir):
    boards_df = QUERIES["daily_boards"](spark, history_dir)
    assert count_max_scan_tasks(boards_df) == 3
    assert [(row.id, row.snapshots) for row in boards_df.collect()] == [
        (NUM_SNAPSHOTS - 1, NUM_SNAPSHOTS)
    ]


@pytest.mark.parametrize(
    ("chosen", "tasks"),
    [({MAX_PARTITION_BYTES_KEY: "8MB"}, 5), ({"spark.oddsmill.scanBytes": "1g"}, 1)],
)
def test_session_config_overrides_scan_partition_size(
    spark, history_dir, chosen, tasks
):
    with settings(spark, chosen):
        assert count_max_scan_tasks(*read_tables(spark, history_dir, "odds")) == tasks


def test_formatted_board_uses_small_scan_partitions_for_store_and_parquet(
    spark, history_dir, tmp_path
):
    store = init_tables(spark, str(tmp_path), start_from=history_dir)
    for input_dir in (store.root, history_dir):
        board_df = QUERIES["format_board_columns"](spark, input_dir)
        assert count_max_scan_tasks(board_df) == 3
        assert [row.game_id for row in board_df.collect()] == [GAME["game_id"]]


@pytest.mark.parametrize("by_provider", [False, True])
def test_last_snapshots_use_small_scan_partitions(spark, history_dir, by_provider):
    latest_df = QUERIES["last_snapshots"](spark, history_dir, by_provider=by_provider)
    assert count_max_scan_tasks(latest_df) == 3
    ranked_ids = sorted((row.recency, row.id) for row in latest_df.collect())
    assert ranked_ids == [(1, NUM_SNAPSHOTS - 1), (2, NUM_SNAPSHOTS - 2)]


def test_latest_odds_use_small_scan_partitions(spark, history_dir):
    latest_df = QUERIES["latest_odds"](spark, history_dir)
    assert count_max_scan_tasks(latest_df) == 3
    assert [row.id for row in latest_df.collect()] == [NUM_SNAPSHOTS - 1]


def test_export_and_import_use_small_partitions(spark, history_dir, tmp_path):
    dfs = [
        spark.read.parquet(table_path(history_dir, name)) for name in ("games", "odds")
    ]
    export_tables(*dfs, str(tmp_path / "export"))
    assert len(list(tmp_path.glob("export/odds/*/*.csv"))) == 3

    store = init_tables(spark, str(tmp_path / "store"))
    assert import_exports(store, str(tmp_path / "export")).isEmpty()
    assert store.odds.read().count() == NUM_SNAPSHOTS
