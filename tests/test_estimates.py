"""Tests that numerical and approximate results stay within their documented error bounds."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from oddsmill.plans import sketches
from oddsmill.queries import health, markets
from oddsmill.queries.definitions import load_sql_statement
from oddsmill.queries.inputs import read_table
from tests.comparison import assert_shape, to_records, run_sql


def run_query(query, spark, data_dir: str) -> pa.Table:
    result_df = query(spark, data_dir)
    arrow_table = result_df.toArrow()
    assert_shape(query.__name__, result_df, to_records(arrow_table))
    return arrow_table


def test_power_fair_prices_satisfy_power_equation(spark, data_dir):
    implied = (
        run_sql(data_dir, load_sql_statement("implied_probabilities"))
        .sort_by("id")
        .to_pandas()
    )
    fair = (
        run_query(markets.power_fair_prices, spark, data_dir).sort_by("id").to_pandas()
    )
    assert list(fair["id"]) == list(implied["id"])
    for side in ("home", "away"):
        expected = implied[f"implied_{side}"] ** fair["exponent"]
        assert np.allclose(fair[f"fair_{side}"], expected, rtol=1e-12, atol=0)
    assert np.allclose(fair["fair_home"] + fair["fair_away"], 1, rtol=1e-14, atol=0)


def test_approx_daily_and_weekly_game_counts_within_tolerance(spark, data_dir):
    odds = run_sql(data_dir, load_sql_statement("dated_odds")).to_pandas(
        date_as_object=False
    )
    odds_by_provider = dict(list(odds.groupby(["sport", "provider"])))
    actual = to_records(run_query(health.approx_games_quoted, spark, data_dir))
    assert len(actual) == odds.groupby(["sport", "provider", "quote_day"]).ngroups
    for row in actual:
        quotes = odds_by_provider[row["sport"], row["provider"]]
        age_days = (np.datetime64(row["quote_day"]) - quotes["quote_day"]).dt.days
        assert row["snapshots"] == (age_days == 0).sum()
        for column, window_days in (("games_day", 1), ("games_week", 7)):
            exact_count = quotes["game_id"][
                age_days.between(0, window_days - 1)
            ].nunique()
            assert row[column] == pytest.approx(exact_count, rel=0.05)


def test_daily_sketches_merge_over_date_range(spark, sample_dir):
    sketches_df = sketches.daily_game_sketches(read_table(spark, sample_dir, "odds"))
    actual = sketches.games_quoted_between(
        sketches_df, date(2025, 9, 3), date(2025, 10, 9)
    )
    expected = f"""
        SELECT sport, provider, count(DISTINCT game_id) AS games
        FROM ({load_sql_statement("dated_odds")})
        WHERE provider IS NOT NULL AND quote_day BETWEEN '2025-09-03' AND '2025-10-09'
        GROUP BY ALL
    """
    actual, expected = (
        {(row["sport"], row["provider"]): row["games"] for row in to_records(result)}
        for result in (actual, run_sql(sample_dir, expected))
    )
    assert actual == pytest.approx(expected, rel=0.05)


def test_approx_line_quantiles_within_rank_error(spark, data_dir):
    odds = run_sql(data_dir, load_sql_statement("dated_odds")).to_pandas()
    lines = odds.melt(
        ["sport", "week_start"], ["over_under", "moneyline_home", "moneyline_away"]
    )
    groups = dict(
        list(lines.dropna().groupby(["sport", "week_start", "variable"])["value"])
    )
    actual = to_records(run_query(health.approx_line_quantiles, spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["sport"], row["week_start"], row["line_name"]].to_numpy()
        assert row["n"] == len(values)
        for column, quantile in sketches.QUANTILES.items():
            assert row[column] in values
            assert (values < row[column]).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= row[column]).sum() >= (quantile - 0.01) * len(values) - 1
