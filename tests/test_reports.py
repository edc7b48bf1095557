"""Tests for boards, line movement and signals against hand-computed results."""

import random
from datetime import date

import pytest
from pyspark.errors import IllegalArgumentException

from oddsmill.plans import board, movement, players, signals
from oddsmill.plans.board import DateOption, BoardFilters
from oddsmill.queries import lines
from oddsmill.schemas import LINE_COLS
from tests.tables import utc_timestamp, make_df

TODAY = date(2025, 9, 4)
GAME_DATES = dict(
    A="THU SEP 4TH", B="MON SEP 05", C="2025-09-11", D="FRI SEP 12TH", E="TBD"
)
HISTORY = [
    ("A", 0, "-1", 40.0, -105, 100),
    ("A", 1, "-3", 44.5, -150, 130),
    ("A", 2, "-3", 45.0, -160, 130),
    ("B", 0, "-2", None, -120, 105),
    ("B", 1, "-2", 41.0, None, 105),
    ("C", 0, "+1", 39.5, 110, -130),
    ("D", 0, "+4", 50.0, 170, -200),
    ("D", 0, "+4.5", 50.0, 170, -200),
    ("E", 0, "-6", 42.0, -250, 200),
    ("E", 1, "-6", 42.0, -250, 200),
    ("unknown", 0, "-1", 38.0, -110, -110),
    ("unknown", 1, "-2", 38.0, -110, -110),
]


def make_games_df(spark, game_dates: dict):
    rows = [
        dict(
            sport="NFL",
            game_id=game_id,
            game_date=day,
            home_team=f"Home {game_id}",
            away_team="Río Elks",
        )
        for game_id, day in game_dates.items()
    ]
    return make_df(spark, "games", rows)


def make_odds_df(spark, history: list[tuple], providers: str = "P"):
    rows = [
        dict(
            zip(LINE_COLS, values),
            sport="NFL",
            game_id=game_id,
            provider=provider,
            updated_at=utc_timestamp(hours=hour),
        )
        for game_id, hour, *values in history
        for provider in providers
    ]
    return make_df(
        spark, "odds", [row | {"id": row_id} for row_id, row in enumerate(rows, 1)]
    )


def make_bet_shares_df(spark, readings: list[tuple]):
    rows = [
        dict(
            id=row_id,
            sport="NFL",
            game_id=game_id,
            fetched_at=utc_timestamp(hours=hour),
            home_bet_share=share,
        )
        for row_id, (game_id, hour, share) in enumerate(readings)
    ]
    return make_df(spark, "bet_shares", rows)


@pytest.fixture
def tables(spark):
    return make_games_df(spark, GAME_DATES), make_odds_df(spark, HISTORY)


def test_board_shows_latest_snapshot_including_nulls(tables):
    assert [
        tuple(row) for row in board.nfl_board(*tables, BoardFilters(TODAY)).take(3)
    ] == [
        ("A", "Sep 04", "Elks @ A", "-3", "45.0", "-160", "+130", "2025-10-26 14:00"),
        ("B", "Sep 05", "Elks @ B", "-2", "41.0", "N/A", "+105", "2025-10-26 13:00"),
        ("E", "TBD", "Elks @ E", "-6", "42.0", "-250", "+200", "2025-10-26 13:00"),
    ]


@pytest.mark.parametrize(
    ("filters", "shown"),
    [
        ({"date_option": DateOption.TODAY}, "A"),
        ({"date_option": DateOption.TOMORROW}, "B"),
        ({"date_option": DateOption.THIS_WEEK}, "ABC"),
        (
            {"date_option": DateOption.SPECIFIC_DATE, "chosen_date": date(2025, 9, 12)},
            "D",
        ),
        ({"date_option": DateOption.SPECIFIC_DATE, "team_pattern": ""}, "ABECD"),
        ({"date_option": "This Week", "team_pattern": "home [b-e]"}, "BC"),
        ({"team_pattern": "rio"}, ""),
    ],
)
def test_board_filters(tables, filters, shown):
    rows = board.nfl_board(*tables, BoardFilters(TODAY, **filters)).collect()
    assert "".join(row.game_id for row in rows) == shown


def test_invalid_regex_raises_even_on_empty_input(spark):
    with pytest.raises(IllegalArgumentException, match="Unclosed group"):
        board.filter_by_team(make_df(spark, "games", []), "(")
    with pytest.raises(IllegalArgumentException, match="Unclosed character class"):
        players.filter_by_player(make_df(spark, "player_stats", []), "[")


def test_line_movement_requires_two_different_non_null_values(tables):
    moves_df = movement.line_movement_details(*tables).drop(
        "sport", "home_team", "away_team"
    )
    assert sorted(map(tuple, moves_df.collect())) == [
        ("A", "Moneyline Home", "-150", "-160"),
        ("A", "Total (O/U)", "44.5", "45.0"),
        ("D", "Spread", "+4", "+4.5"),
    ]


def test_last_snapshots_per_provider(spark):
    odds_df = make_odds_df(spark, HISTORY[:3], providers="PQ")
    assert sorted(row.id for row in movement.last_snapshots(odds_df, 3).collect()) == [
        4,
        5,
        6,
    ]
    ranked_rows = movement.last_snapshots(odds_df, 2, by_provider=True).collect()
    assert sorted((row.id, row.recency) for row in ranked_rows) == [
        (3, 2),
        (4, 2),
        (5, 1),
        (6, 1),
    ]


def test_drift_against_crowd_uses_bet_shares_and_falls_back_to_opening_favourite(spark):
    closing_lines = {
        "A": (-120, 100),
        "B": (-220, 180),
        "C": (-160, 140),
        "D": (-120, 100),
    }
    history = [(game_id, 0, None, None, -165, 145) for game_id in closing_lines]
    history += [
        (game_id, 1, None, None, *moneylines)
        for game_id, moneylines in closing_lines.items()
    ]
    tables = make_games_df(spark, GAME_DATES), make_odds_df(
        spark, history, providers="PQR"
    )
    shares_df = make_bet_shares_df(
        spark, [("B", 0, 0.9), ("B", 1, 0.2), ("D", 0, 0.3), ("D", 1, 70.0)]
    )

    def get_flagged_games(bet_shares_df):
        rows = signals.drift_against_crowd(*tables, 2025, bet_shares_df).collect()
        return sorted(
            (r.game_id, r.public_side, r.basis, r.providers_against) for r in rows
        )

    fallback = ("home", "opening_favourite", 3)
    assert get_flagged_games(None) == [("A", *fallback), ("D", *fallback)]
    assert get_flagged_games(shares_df) == [
        ("A", *fallback),
        ("B", "away", "bet_shares", 3),
    ]


def test_reverse_line_movement_uses_latest_valid_bet_share(spark):
    home_moneylines = [-150, -140, -130, -135, -125, -120, -128]
    odds_df = make_odds_df(
        spark,
        [
            ("A", hour, None, None, price, None)
            for hour, price in enumerate(home_moneylines)
        ],
    )
    shares_df = make_bet_shares_df(
        spark, [("A", 2, 0.7), ("A", 4, -1.0), ("A", 5, 0.5), ("A", 6, 0.0)]
    )
    flagged_rows = signals.reverse_line_movement(
        make_df(spark, "games", []), odds_df, shares_df
    ).collect()
    assert sorted((row.id, row.toward, row.home_bet_share) for row in flagged_rows) == [
        (3, "away", 0.7),
        (5, "away", 0.7),
        (7, "home", 0.0),
    ]


def test_injected_outlier_line_paths_rank_first(spark, tiny_slices):
    rng = random.Random(5)
    paths = {f"calm {n}": [rng.randrange(8) for _ in range(10)] for n in range(80)}
    paths["slide"] = [12 * hour for hour in range(10)]
    paths["seesaw"] = [0, 90] * 4 + [0, 0]
    history = [
        (game_id, hour, None, None, -120 - offset, 100 + offset)
        for game_id, offsets in paths.items()
        for hour, offset in enumerate(offsets)
    ]
    games_df = make_games_df(spark, dict.fromkeys(paths))
    odds_df = make_odds_df(spark, history)
    rows = signals.unusual_line_paths(games_df, odds_df).orderBy("place").collect()
    assert [row.place for row in rows] == list(range(1, 83))
    assert {row.game_id: row.main_trait for row in rows[:2]} == {
        "slide": "net_drift",
        "seesaw": "volatility",
    }


def test_line_paths_are_ranked_by_score_within_each_sport(spark, data_dir):
    ranked_pdf = lines.unusual_line_paths(spark, data_dir).toArrow().to_pandas()
    for _, sport_pdf in ranked_pdf.sort_values("place").groupby("sport"):
        assert list(sport_pdf["place"]) == list(range(1, len(sport_pdf) + 1))
        assert (
            sport_pdf["score"].is_monotonic_decreasing
            and sport_pdf["game_id"].is_unique
        )
