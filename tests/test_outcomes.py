"""Tests for line settlement, team records and signal backtests against hand-computed results."""

import math
from datetime import date

import pytest

from oddsmill.plans import outcomes
from oddsmill.schemas import LINE_COLS
from tests.tables import utc_timestamp, make_df


@pytest.fixture
def games(spark):
    """Evening games whose start time falls on the next day in UTC."""
    rows = [
        dict(
            sport="NFL",
            game_id=game_id,
            game_date=game_date,
            start_time="6:20PM",
            **teams,
        )
        for game_id, game_date, teams in (
            ("A", "SUN OCT 26", dict(home_team="Birch Foxes", away_team="Alder Owls")),
            ("B", "MON OCT 27", dict(home_team="Owls", away_team=" ")),
        )
    ]
    return make_df(spark, "games", rows)


@pytest.fixture
def results(spark):
    """Game A ends 24-17 after a correction. Game B ends 10-20, and its later result is retracted."""
    score_reports = [("A", 26, 0, 3), ("A", 26, 24, 17), ("B", 27, 10, 20)]
    score_reports += [("B", 30, 1, 0), ("B", 30, -1, 0)]
    rows = [
        dict(
            id=n,
            sport="NFL",
            game_id=game_id,
            game_day=date(2025, 10, day),
            fetched_at=utc_timestamp(days=9),
        )
        | dict(
            home_abbr="BIR",
            away_abbr="ALD",
            home_score=home_score,
            away_score=away_score,
        )
        for n, (game_id, day, home_score, away_score) in enumerate(score_reports)
    ]
    return make_df(spark, "results", rows)


def make_odds_df(spark, snapshots: list[tuple]):
    rows = [
        dict(
            zip(LINE_COLS, lines), id=n, sport="NFL", game_id=game_id, provider=provider
        )
        | {"updated_at": utc_timestamp(hours=hour)}
        for n, (game_id, provider, hour, *lines) in enumerate(snapshots)
    ]
    return make_df(spark, "odds", rows)


@pytest.fixture
def closing(spark):
    snapshots = [
        ("A", "P", 0, "+1 | 30", 30.0, 100, -120),
        ("A", "P", 1, "+7 | 41", 41.0, -150, 150),
        ("A", "P", 13, "+20 | 60", 60.0, -900, 700),
        ("A", "Q", 1, "BIR -6.5", 40.5, -400, 400),
        ("A", "R", 1, "bir -9", None, 50, 100),
    ]
    return make_odds_df(spark, snapshots)


def test_settles_closing_lines(games, closing, results):
    settled = outcomes.settle_closing_lines(games, closing, results, 2025).collect()
    assert {row.provider: row[4:] for row in settled} == {
        "P": (24, 17, 7.0, "push", 41.0, "push", "home", 100 / 150, 0.6),
        "Q": (24, 17, 6.5, "home", 40.5, "over", "home", 0.25, 0.8),
        "R": (24, 17, None, None, None, None, "home", None, None),
    }


def test_calibration_per_bin_and_overall(games, closing, results):
    settled_df = outcomes.settle_closing_lines(games, closing, results, 2025)
    actual = {
        row[1:3]: row[3:] for row in outcomes.provider_calibration(settled_df).collect()
    }
    assert actual.keys() == {("P", 6), ("P", -1), ("Q", 8), ("Q", -1)}
    assert actual["P", 6] == pytest.approx((1, 0.6, 1, 0.16, -math.log(0.6)))


def test_games_without_odds_count_only_toward_straight_up_record(
    games, closing, results
):
    records = outcomes.team_records(games, closing, results, 2025).collect()
    assert {row.nickname: row[2:] for row in records} == {
        "Foxes": (1, 0, 0, 24, 17, 1, 0, 0, 1, 0, 0),
        "Owls": (0, 2, 0, 27, 44, 0, 1, 0, 1, 0, 0),
    }


def test_backtest_bets_only_first_signal_per_game_and_type(spark, games, results):
    price_history = [(0, -110), (1, -130), (2, -200)]
    snapshots = [
        ("A", provider, hour, None, None, home_price, 100)
        for provider in "PQR"
        for hour, home_price in price_history
    ]
    snapshots += [
        ("B", "P", hour, None, None, home_price, 100)
        for hour, home_price in price_history
    ]
    base_share_row = dict(sport="NFL", home_bet_share=0.2, fetched_at=utc_timestamp())
    bet_shares_df = make_df(
        spark,
        "bet_shares",
        [base_share_row | {"id": ord(game_id), "game_id": game_id} for game_id in "AB"],
    )
    actual_df = outcomes.signal_backtest(
        games, make_odds_df(spark, snapshots), bet_shares_df, results, 2025
    )
    assert {
        (row.signal_name, row.game_day.day): row[3:] for row in actual_df.collect()
    } == {
        ("steam", 26): (1, 1, 7692, 7692, 0),
        ("reverse", 26): (1, 1, 7692, 7692, 0),
        ("reverse", 27): (1, 0, -10_000, -2308, 10_000),
    }
