"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from oddsmill import files
from oddsmill.plans import history
from oddsmill.queries import all_queries
from oddsmill.queries.inputs import read_table
from oddsmill.session import materialize, get_shared_dir, short_lived_scratch
from tests.tables import settings

QUERIES = all_queries()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, awkward_dir):
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, large_table_conf):
        yield lambda name: get_executed_plan(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("implied_probabilities", 0),
        ("power_fair_prices", 0),
        ("spread_points", 0),
        ("parse_game_dates", 0),
        ("top_players", 0),
        ("latest_odds", 1),
        ("last_snapshots", 1),
        ("line_change_history", 1),
        ("line_reversals", 1),
        ("arbitrage_history", 1),
        ("total_spikes", 1),
        ("sportsbook_nfl_quotes", 1),
        ("line_movement_report", 2),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert plan(name).count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    ("name", "reduction"),
    [
        ("nfl_board", "partial_max_by"),
        ("line_movement_report", "WindowGroupLimit.*Partial"),
        ("approx_busiest_games", "WindowGroupLimit.*Partial"),
        ("biggest_movers", "WindowGroupLimit.*Partial"),
        ("top_players", "TakeOrderedAndProject"),
    ],
)
def test_rows_are_reduced_before_the_shuffle(plan, name, reduction):
    assert re.search(reduction, plan(name))


def test_predicate_pushdown_and_column_pruning(plan):
    assert plan("nfl_board").count("EqualTo(sport,NFL)") == 2
    assert "EqualTo(feed,mlb_schedule)" in plan("schedule_window")
    assert "struct<sport:string,game_id:string,updated_at:timestamp>" in plan(
        "games_with_history"
    )


def test_python_udf_runs_once_for_html_and_only_as_fallback_for_json(plan):
    assert plan("sportsbook_rows").count("ArrowEvalPython") == 1
    for name, feed in (
        ("schedule_games", "mlb_schedule"),
        ("scoreboard_odds", "nfl_scoreboard"),
    ):
        (udf_node,) = re.findall("ArrowEvalPython.*", plan(name))
        assert f"isnull({feed}#" in udf_node and "from_json" not in udf_node


@pytest.mark.parametrize(
    "job", [history.line_change_history, history.line_reversals, history.line_intervals]
)
def test_sliced_history_plan_has_two_scans(spark, awkward_dir, tiny_slices, job):
    sliced_plan = get_executed_plan(job(read_table(spark, awkward_dir, "odds")))
    assert "_slice#" in sliced_plan and sliced_plan.count("FileScan") == 2


@pytest.mark.parametrize(
    "name", ["arbitrage_history", "provider_price_gaps", "provider_lead_lag"]
)
def test_provider_comparisons_partition_skewed_games_by_slice(
    spark, awkward_dir, tiny_slices, name
):
    sliced_plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert re.search("Exchange hashpartitioning.*_slice#", sliced_plan)


@pytest.mark.parametrize(
    "name", ["view_summary", "odds_coverage", "provider_price_gaps"]
)
def test_no_cartesian_or_nested_loop_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(name))


def test_scratch_tables_are_written_to_shared_dir(spark):
    scratch_files = materialize(spark.range(1), "numbers").inputFiles()
    assert scratch_files and all(
        get_shared_dir(spark) in file for file in scratch_files
    )


def test_short_lived_scratch_removes_only_tables_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with short_lived_scratch(spark):
        scoped_files = materialize(outer_df, "numbers").inputFiles()
    assert not any(files.is_file(spark, file) for file in scoped_files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_does_not_fall_back_to_local_disk_on_cluster(master):
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
