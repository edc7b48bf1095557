"""Tests for middles, stale quotes, key numbers and sharpness on hand-built odds for one game."""

import pytest

from oddsmill.plans import opportunities
from tests.tables import utc_timestamp, make_df

GAME = {"sport": "NFL", "game_id": "A"}


def make_odds_df(spark, columns: str, rows: list[tuple]):
    """Build odds snapshots from (provider, hour, *values) tuples, with `columns` naming the values."""
    snapshots = [
        dict(
            zip(columns.split(), values),
            **GAME,
            id=n,
            provider=provider,
            updated_at=utc_timestamp(hours=hour),
        )
        for n, (provider, hour, *values) in enumerate(rows)
    ]
    return make_df(spark, "odds", snapshots)


@pytest.mark.parametrize(
    ("totals", "middles"),
    [
        ([8.0, 9.0], []),
        ([8.5, 9.0], []),
        ([8.5, 9.5], [(8.5, 9.5, 1)]),
        ([8.0, 9.5], [(8.0, 9.5, 1)]),
        ([44.5, 47.5, 455.0], [(44.5, 47.5, 3)]),
        ([44.5, 47.5, 445.0, 475.0], [(44.5, 47.5, 3)]),
        ([44.5, 455.0, None], []),
    ],
)
def test_middle_requires_score_that_wins_both_bets(spark, totals, middles):
    quotes = [
        *[(f"Book {n}", 0, total) for n, total in enumerate(totals)],
        ("Gone", -7, 7.0),
    ]
    actual = opportunities.total_middles(
        make_odds_df(spark, "over_under", quotes)
    ).collect()
    assert [
        (row.over_total, row.under_total, row.winning_scores) for row in actual
    ] == middles


@pytest.mark.parametrize(
    ("spreads", "moves"),
    [
        (
            ["BIR -2.5", "BIR -3", "47.5", "bir -7.5"],
            [
                ("BIR", -2.5, -3, -3, "onto"),
                ("BIR", -3, -7.5, -7, "through"),
                ("BIR", -3, -7.5, -3, "off"),
            ],
        ),
        (["ALD -3.5", "BIR -1"], [("BIR", 3.5, -1, 3, "through")]),
        (["BIR -3", "EVEN"], [("BIR", -3, 0, -3, "off")]),
        (["+6.5 | 47", "+7 | 47", "+7 | 48", "BIR -7"], [("away", 6.5, 7, 7, "onto")]),
    ],
)
def test_key_number_moves_in_both_spread_formats(spark, spreads, moves):
    odds_df = make_odds_df(
        spark,
        "spread_details",
        [("P", *hour_and_spread) for hour_and_spread in enumerate(spreads)],
    )
    actual = (
        opportunities.key_number_moves(odds_df).orderBy("id", "key_number").collect()
    )
    assert [row[5:] for row in actual] == moves


EVEN = (-110, -110)
HOME = (-300, 300)
AWAY = (300, -300)


@pytest.mark.parametrize(
    ("own", "rival", "stale"),
    [
        (
            dict.fromkeys(range(13), EVEN),
            {0: EVEN, 12: HOME},
            [(12 * 3600, 0.5, 0.5, 0.75)],
        ),
        ({0: AWAY, 2: EVEN}, {3: AWAY, 12: HOME}, [(10 * 3600, 0.5, 0.25, 0.75)]),
        ({0: EVEN}, {0: HOME, 12: HOME}, []),
        ({0: EVEN}, {0: HOME, 12: (-150, 150)}, []),
        ({0: EVEN, 5: AWAY, 8: EVEN}, {0: EVEN, 12: HOME}, []),
    ],
    ids=[
        "repeated",
        "late_rival",
        "rival_stood_still",
        "rival_came_closer",
        "changed_lately",
    ],
)
def test_quote_is_stale_when_unchanged_while_competitor_diverges(
    spark, own, rival, stale
):
    histories = {"Own": own, "Rival": rival}
    rows = [
        (provider, hour, *prices)
        for provider in histories
        for hour, prices in histories[provider].items()
    ]
    actual_df = opportunities.stale_quotes(
        make_odds_df(spark, "moneyline_home moneyline_away", rows)
    )
    assert [(row.provider, row[4:]) for row in actual_df.collect()] == [
        ("Own", row) for row in stale
    ]


def test_sharpness_measures_distance_from_competitor_closing_prices(spark):
    open_close_prices = {"P": (EVEN, HOME), "Q": (HOME, HOME), "R": (AWAY, EVEN)}
    rows = [
        (provider, hour, *open_close_prices[provider][hour])
        for provider in open_close_prices
        for hour in (0, 1)
    ]
    odds_df = make_odds_df(
        spark, "moneyline_home moneyline_away", [*rows, ("P", 9, *AWAY)]
    )
    games_df = make_df(spark, "games", [GAME | {"start_time": "2025-10-26T20:00Z"}])
    actual = opportunities.provider_sharpness(games_df, odds_df, 2025).collect()
    assert {row.provider: row[2:] for row in actual} == {
        "P": (1, 0.125, -0.125, 0.125),
        "Q": (1, 0.125, 0.125, 0.125),
        "R": (1, 0.5, -0.5, 0.25),
    }
