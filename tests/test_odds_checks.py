"""Tests that odds validation shuffles once and handles duplicates and skew, on synthetic rows."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from oddsmill.plans.quality import check_odds
from tests.tables import utc_timestamp, make_df, settings

GAME = {"sport": "NFL", "game_id": "Owls@Foxes"}
QUOTE = GAME | {"provider": "Alder", "over_under": 47.5, "updated_at": utc_timestamp()}


def test_snapshots_are_shuffled_once_for_all_rules(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        odds_df = make_df(spark, "odds", [QUOTE | {"id": 1}])
        checked_df = check_odds(make_df(spark, "games", [GAME]), odds_df)
        plan = checked_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "game_id",
        "game_id",
    ]
    assert not checked_df.inputFiles()


@pytest.mark.parametrize("contents", [1, 400])
def test_distributes_hot_key_and_flags_only_later_duplicates(
    spark, tiny_slices, contents
):
    rows = [QUOTE | {"id": n, "over_under": float(n % contents)} for n in range(800)]
    rows += [QUOTE | {"id": n, "game_id": "Elks@Foxes"} for n in (800, 801)]
    checked_df = check_odds(
        make_df(spark, "games", [GAME, GAME]), make_df(spark, "odds", rows)
    )
    actual = checked_df.select(
        "id", "reasons", spark_partition_id().alias("task")
    ).collect()

    expected = [(n, ["duplicate"] if n >= contents else []) for n in range(800)]
    expected += [(800, ["unknown_game"]), (801, ["unknown_game", "duplicate"])]
    assert sorted((row.id, row.reasons) for row in actual) == expected
    partition_ids = {row.task for row in actual if row.id < 800}
    assert len(partition_ids) >= min(4, spark.sparkContext.defaultParallelism)
