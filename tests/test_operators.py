"""Tests that skew-resistant operators match naive implementations and distribute hot keys."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    pmod,
    sort_array,
    spark_partition_id,
    substring_index,
)

from oddsmill.operators import series
from oddsmill.operators.components import connected_components
from oddsmill.operators.neighbours import nearest_neighbours
from oddsmill.operators.series import Series
from oddsmill.operators.skew import SLICE_ROWS_CONF, salted_join
from oddsmill.operators.timeline import MEMBER_SLOTS, as_of_join, add_latest_per_member
from tests.comparison import assert_same_rows, to_records
from tests.tables import settings

ORDER_COLS = ("time", "id")
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    SLICE_ROWS_CONF: "50",
}


@pytest.fixture(scope="module")
def events(spark):
    """Events with two hot keys, one of them null. Most rows share a time and have a null value."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["busy", None, f"key {rng.randrange(200)}"]),
            rng.choice([50, 50, rng.randrange(100)]),
            row_id,
            rng.randrange(100) if rng.random() < 0.05 else None,
        )
        for row_id in range(3000)
    ]
    return spark.createDataFrame(rows, "key string, time int, id int, value int")


def test_scans_match_native_window_functions(events, tiny_slices):
    value = col("value")
    sliced_series = Series.of(events, ["key"], ORDER_COLS)
    assert sliced_series.has_cuts
    actual = sliced_series.scan(
        before=series.previous_non_null(value),
        after=series.next_non_null(value),
        most=series.max_before(value),
        total=series.sum_before(value),
    )
    window = Window.partitionBy("key").orderBy(*ORDER_COLS)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = events.select(
        "id",
        last(value, ignorenulls=True).over(preceding_window).alias("before"),
        first(value, ignorenulls=True).over(following_window).alias("after"),
        F.max(value).over(preceding_window).alias("most"),
        F.sum(value).over(preceding_window).alias("total"),
    )
    assert_same_rows(actual.rows.select(expected_df.columns), to_records(expected_df))


def test_neighbours_match_lag_across_short_and_empty_slices(events, tiny_slices):
    has_value = isnotnull("value")
    actual_df = (
        Series.of(events, ["key"], ORDER_COLS)
        .where(has_value)
        .neighbours("nearby", "value", 2)
    )
    window = Window.partitionBy("key").orderBy(*ORDER_COLS)
    neighbour_values = array(
        *[lag("value", offset).over(window) for offset in (2, 1, -1, -2)]
    )
    expected_df = events.where(has_value).select("id", neighbour_values.alias("nearby"))
    assert_same_rows(actual_df.select("id", "nearby"), to_records(expected_df))


def test_slice_size_is_bounded_with_tied_timestamps(spark, events):
    with settings(spark, {SLICE_ROWS_CONF: "50"}):
        sliced_series = Series.of(events, ["key"], ORDER_COLS)
    assert (
        sliced_series.rows.groupBy(*sliced_series.partition)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, events, how):
    lookup_df = spark.createDataFrame(
        [("busy", 1), ("busy", 2), ("key 3", 3)], "key string, n int"
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(events, lookup_df, ["key"], salt="id", how=how)
        assert_same_rows(joined_df, to_records(events.join(lookup_df, "key", how)))
        rows_with_partition_id = to_records(
            joined_df.withColumn("task", spark_partition_id())
        )
    assert (
        len({row["task"] for row in rows_with_partition_id if row["key"] == "busy"})
        >= 5
    )


@pytest.mark.parametrize("ties_before", [True, False])
def test_as_of_join(events, tiny_slices, ties_before):
    left_df = events.where(isnull("value")).drop("value")
    right_df = events.where(isnotnull("value"))
    sorted_right_rows = to_records(right_df.orderBy(*ORDER_COLS))
    expected = []
    for left_row in to_records(left_df):
        candidates = [
            right_row
            for right_row in sorted_right_rows
            if right_row["key"] == left_row["key"]
        ]
        num_preceding = sum(
            right_row["time"] < left_row["time"] + ties_before
            for right_row in candidates
        )
        ids = [None, *[right_row["id"] for right_row in candidates], None]
        expected.append(
            {
                "id": left_row["id"],
                "before": ids[num_preceding],
                "after": ids[num_preceding + 1],
            }
        )
    actual_df = as_of_join(left_df, right_df, ["key"], "time", "id", ties_before)
    assert_same_rows(
        actual_df.select("id", "before.id", "after.id").toDF(*expected[0]), expected
    )


@pytest.mark.parametrize("members", [3, 2 * MEMBER_SLOTS + 1])
def test_add_latest_per_member_supports_any_member_count(events, tiny_slices, members):
    input_df = events.withColumn("member", pmod(F.hash("id"), members))
    actual_df = add_latest_per_member(
        input_df, ["key"], "member", ORDER_COLS, value=[], like=input_df
    )
    latest_ids, expected = {}, []
    for row in to_records(input_df.orderBy(*ORDER_COLS)):
        latest_ids.setdefault(row["key"], {})[row["member"]] = row["id"]
        expected.append(
            {"id": row["id"], "ids": sorted(latest_ids[row["key"]].values())}
        )
    ids = sort_array(array_compact("standing.id")).alias("ids")
    assert_same_rows(actual_df.select("id", ids), expected)


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_of_chain_star_and_isolated_node(spark, links_per_task):
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(300)]
    edges += [("star 0", f"star {n}") for n in range(1, 100)] + [("loner 0", "loner 0")]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "node string, other string"), links_per_task
    )
    node_prefixes = collect_set(substring_index("node", " ", 1))
    actual = (
        components_df.groupBy("component")
        .agg(node_prefixes, count("*"))
        .drop("component")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (["chain"], 301),
        (["loner"], 1),
        (["star"], 100),
    ]


def test_nearest_neighbours_are_exact_with_duplicate_points_and_owner_skew(
    spark, tiny_slices
):
    rng = np.random.default_rng(3)
    feature_cols = ["x", "y", "z"]
    coords = rng.normal(size=(2400, 3)).round(1)
    owners = rng.integers(1, 500, 2400)
    coords[:600] = 0.5
    coords[600:1000] += 9
    owners[400:1000] = 0
    points = pd.DataFrame(coords, columns=feature_cols).assign(
        id=range(2400), owner=owners
    )

    actual = nearest_neighbours(
        spark.createDataFrame(points), feature_cols, 5, min_cell_points=100
    )
    actual = actual.toArrow().to_pandas().sort_values(["id", "place"])

    distances = np.linalg.norm(coords[:, None] - coords, axis=2)
    distances[owners[:, None] == owners] = np.inf
    assert not actual.duplicated(["id", "neighbour_id"]).any()
    assert np.allclose(
        actual["distance"], distances[actual["id"], actual["neighbour_id"]]
    )
    assert np.allclose(actual["distance"], np.sort(distances)[:, :5].ravel())


def test_nearest_neighbours_with_fewer_than_k_candidates(spark):
    rows = [(1, "a", 0.0), (2, "a", 1.0), (3, "b", 3.0)]
    points_df = spark.createDataFrame(rows, "id long, owner string, x double")
    assert sorted(map(tuple, nearest_neighbours(points_df, ["x"], 5).collect())) == [
        (1, 1, 3, 3.0),
        (2, 1, 3, 2.0),
        (3, 1, 2, 2.0),
        (3, 2, 1, 3.0),
    ]
