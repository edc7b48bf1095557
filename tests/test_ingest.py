"""Tests that the ingest jobs match a pure-Python reference implementation."""

from collections import defaultdict
from datetime import date
from functools import cache

import pytest

from oddsmill.queries import defaults, health, ingest, steps
from tests.comparison import assert_same_rows
from tests.plain_ingest import PlainIngest, get_nested, parse_json_object
from tests.tables import read_rows

get_reference_ingest = cache(PlainIngest)

GAME_FEEDS = {
    "mlb_schedule": ingest.mlb_schedule_ingest,
    "mlb_sportsbook": ingest.mlb_sportsbook_ingest,
    "nfl_sportsbook": ingest.nfl_sportsbook_ingest,
    "nfl_scoreboard": ingest.nfl_scoreboard_ingest,
}


@pytest.fixture
def assert_returns(spark, data_dir):
    return lambda query, expected: assert_same_rows(
        query(spark, data_dir), expected, query=query.__name__
    )


@pytest.mark.parametrize("feed", GAME_FEEDS)
def test_game_feed_records_and_outcomes(assert_returns, data_dir, feed):
    assert_returns(GAME_FEEDS[feed], get_reference_ingest(data_dir, feed).accepted)


def test_leaderboards_are_upserted(assert_returns, data_dir):
    assert_returns(
        ingest.mlb_leaderboard_ingest, get_reference_ingest(data_dir).player_stats()
    )


def test_refresh_all_feeds(assert_returns, data_dir):
    assert_returns(ingest.refresh_all, get_reference_ingest(data_dir).refreshed_games())


def test_current_lines_after_refresh(assert_returns, data_dir):
    assert_returns(
        ingest.refresh_then_board, get_reference_ingest(data_dir).current_lines()
    )


def test_sportsbook_rows(assert_returns, data_dir):
    assert_returns(ingest.sportsbook_rows, get_reference_ingest(data_dir).team_rows)


def test_leaderboard_rows(assert_returns, data_dir):
    batters = get_reference_ingest(data_dir, "mlb_leaderboard").accepted
    assert_returns(ingest.leaderboard_rows, batters)


def test_rejected_records(assert_returns, data_dir):
    assert_returns(ingest.rejected_records, get_reference_ingest(data_dir).rejected)


def test_ingest_counts(assert_returns, data_dir):
    assert_returns(ingest.ingest_counts, get_reference_ingest(data_dir).counts)


def test_schedule_window(assert_returns, data_dir):
    listings = defaultdict(list)
    for game in get_reference_ingest(data_dir, "mlb_schedule").accepted:
        if 0 <= (game["official_date"] - defaults.SCHEDULE_START).days <= 7:
            listings[game["official_date"], game["game_id"]].append(game)
    expected = [games[-1] | {"listings": len(games)} for games in listings.values()]
    assert_returns(ingest.schedule_window, expected)


@pytest.mark.parametrize(
    ("step", "feed", "needs"),
    [
        (steps.schedule_games, "mlb_schedule", "game_id"),
        (steps.scoreboard_games, "nfl_scoreboard", "game_id"),
        (steps.scoreboard_odds, "nfl_scoreboard", "updated_at"),
        (steps.sportsbook_nfl_quotes, "nfl_sportsbook", "game_id"),
        (steps.sportsbook_mlb_quotes, "mlb_sportsbook", "game_id"),
        (steps.type_player_stats, "mlb_leaderboard", "cells"),
        (steps.combine_sources, None, "game_id"),
    ],
)
def test_extraction_steps(spark, awkward_dir, step, feed, needs):
    expected = [
        record
        for record in get_reference_ingest(awkward_dir, feed).accepted
        if record.get(needs)
    ]
    assert_same_rows(step(spark, awkward_dir).drop("pos", "start_ts"), expected)


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        (date(2025, 11, 7), date(2025, 11, 7), {7}),
        (date(2025, 10, 30), None, {1, 6}),
        (date(2025, 11, 2), None, {6, 7}),
    ],
)
def test_filters_schedule_by_date_range(spark, awkward_dir, start, end, days):
    expected_dates = {date(2025, 11, day) for day in days}
    scheduled_games = get_reference_ingest(awkward_dir, "mlb_schedule").accepted
    expected = [
        game for game in scheduled_games if game["official_date"] in expected_dates
    ]
    assert {game["official_date"] for game in expected} == expected_dates
    listings_df = steps.filter_schedule_window(spark, awkward_dir, start, end)
    assert {"payload_id", "pos", "game_id", "official_date", "status"} <= set(
        listings_df.columns
    )
    assert_same_rows(listings_df.drop("start_ts"), expected)


def test_pairs_team_rows_by_position(spark, data_dir):
    rows_by_position = {
        (r["payload_id"], r["table_idx"], r["row_idx"]): r
        for r in get_reference_ingest(data_dir).team_rows
    }
    expected = []
    for (payload_id, table_idx, row_idx), away in rows_by_position.items():
        home = rows_by_position.get((payload_id, table_idx, row_idx + 1))
        reject_reason = (
            None if away["team"] and get_nested(home, "team") else "missing_team"
        )
        pair = {
            "payload_id": payload_id,
            "table_idx": table_idx,
            "pair_idx": row_idx // 2,
            "feed": away["feed"],
            "game_date": away["date_label"],
            "start_time": "TBD" if away["start_time"] is None else away["start_time"],
            "home_team": get_nested(home, "team"),
            "away_team": away["team"],
            "over_under": away["total"],
            "moneyline_home": get_nested(home, "prices", -1),
            "moneyline_away": get_nested(away, "prices", -1),
            "fault": reject_reason if home else "unpaired_row",
        }
        expected += [] if row_idx % 2 else [pair]
    pairs_df = steps.pair_team_rows(spark, data_dir)
    assert pairs_df.columns == list(expected[0])
    assert_same_rows(pairs_df, expected)


def _iter_nested_fields(value, path):
    if isinstance(value, dict):
        children = [
            ([*path, "." if path else "", key], child) for key, child in value.items()
        ]
    else:
        children = (
            [([*path, "[]"], child) for child in value]
            if isinstance(value, list)
            else []
        )
    for child_path, child in children:
        yield "".join(child_path), type(child)
        yield from _iter_nested_fields(child, child_path)


def test_payload_field_profile(assert_returns, data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    payloads_by_field = defaultdict(list)
    for payload in {
        row["payload_id"]: row for row in read_rows(data_dir, "payloads")
    }.values():
        if payload["feed"] in ("mlb_schedule", "nfl_scoreboard"):
            for path, value_type in _iter_nested_fields(
                parse_json_object(payload["body"]), []
            ):
                payloads_by_field[
                    payload["feed"], path, json_types.get(value_type, "number")
                ].append(payload)
    expected = [
        {
            **dict(zip(("feed", "json_path", "json_type"), key)),
            "occurrences": len(payloads),
            "payloads": len({payload["payload_id"] for payload in payloads}),
            "first_seen": min(payload["fetched_at"] for payload in payloads),
            "last_seen": max(payload["fetched_at"] for payload in payloads),
        }
        for key, payloads in payloads_by_field.items()
    ]
    assert_returns(health.payload_field_profile, expected)
