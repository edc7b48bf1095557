"""Tests that features are point-in-time correct and season outlooks match exhaustive enumeration."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest

from oddsmill.models.features import pregame_features
from oddsmill.models.outlook import simulate_season
from oddsmill.queries import defaults, scores
from oddsmill.queries.definitions import load_sql_statement
from tests.comparison import assert_shape, to_records, run_sql
from tests.tables import utc_timestamp, make_df


def test_team_form_uses_results_as_of_each_cutoff(spark, tiny_slices):
    # The last two start times straddle local midnight at the end of the 28th day after the played game.
    start_times = [
        "10-11T03:00",
        "10-11T18:00",
        "10-12T17:59",
        "10-12T18:00",
        "10-13T18:00",
    ]
    start_times += ["10-14T18:00", "11-08T06:59", "11-08T07:00"]
    teams = dict(sport="NFL", home_team="Birch Foxes", away_team="Owls")
    games = [
        teams | {"game_id": start, "start_time": f"2025-{start}Z"}
        for start in start_times
    ]
    games.append(
        dict(sport="NFL", game_id="Played", home_team="Elks", away_team="BIR Foxes")
    )
    played_game = dict(
        sport="NFL", game_id="Played", game_day=date(2025, 10, 10), home_score=10
    )
    score_updates = [("10-10 20:00", 17), ("10-12 17:00", 99), ("10-12 17:00", 3)]
    score_updates += [("10-13 17:00", None), ("10-14 17:00", 12)]
    results = [
        played_game
        | {"id": i, "fetched_at": utc_timestamp(f"2025-{time}"), "away_score": score}
        for i, (time, score) in enumerate(score_updates)
    ]
    tables = dict(games=games, odds=[], bet_shares=[], results=results * 20)
    actual = pregame_features(
        *(make_df(spark, *table) for table in tables.items()), 2025
    ).collect()
    form_by_game = {row.game_id: (row.home_played, row.home_margin) for row in actual}
    no_form = (0, None)
    assert form_by_game == dict(
        zip(
            start_times,
            [no_form, (1, 7), (1, 7), (1, -7), no_form, (1, 2), (1, 2), no_form],
        )
    )
    assert {(row.providers, row.away_played, row.home_score) for row in actual} == {
        (0, 0, None)
    }


def test_rewriting_features_does_not_duplicate_games(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        to_records(
            scores.pregame_features(
                spark, awkward_dir, lead_seconds, str(tmp_path)
            ).orderBy("cutoff")
        )
        for lead_seconds in (3600, 60)
    )
    cutoff_shifts = [
        (new["cutoff"] - old["cutoff"])
        for old, new in zip(first_run, second_run, strict=True)
    ]
    assert {shift.total_seconds() for shift in cutoff_shifts} == {3540}


def test_simulation_matches_exhaustive_enumeration_for_any_batch_size(spark):
    wins = {"A": 2, "B": 1, "C": 2, "D": 0, "E": 3}
    schedule = [("A", "B", 0.3), ("A", "B", 0.3), ("B", "A", 0.5), ("C", "D", 0.9)]
    schedule += [("D", "C", 0.6), ("B", "C", 0.7), ("D", "A", 0.2), ("B", "D", 0.5)]
    first_place_probs = Counter(Alone=1.0)
    expected_wins = Counter()
    for outcomes in product((True, False), repeat=len(schedule)):
        winners = [
            (h, p) if home_won else (a, 1 - p)
            for (h, a, p), home_won in zip(schedule, outcomes)
        ]
        season_prob, totals = math.prod(p for _, p in winners), Counter(wins)
        totals.update(winner for winner, _ in winners)
        leaders = [team for team in totals if totals[team] == max(totals.values())]
        first_place_probs.update({team: season_prob / len(leaders) for team in leaders})
        expected_wins.update(
            {team: season_prob * total for team, total in totals.items()}
        )

    standings_df = spark.createDataFrame(
        [("NFL", team, "A", 5, win_count) for team, win_count in wins.items()]
        + [("NFL", "Alone", "Z", 1, 0)],
        "sport string, nickname string, pool string, pool_size long, wins long",
    )
    fixtures_df = spark.createDataFrame(
        [("NFL", str(i), *fixture) for i, fixture in enumerate(schedule)],
        ["sport", "game_id", "home_nickname", "away_nickname", "home_chance"],
    )
    unbatched, batched = (
        {
            row.nickname: row
            for row in simulate_season(
                standings_df, fixtures_df, teams_per_lot=batch_size
            ).collect()
        }
        for batch_size in (5, 1)
    )
    assert unbatched.keys() == {*wins, "Alone"}
    for team, row in unbatched.items():
        assert row.expected_wins == pytest.approx(expected_wins[team])
        assert (
            row.first_chance
            == batched[team].first_chance
            == pytest.approx(first_place_probs[team], abs=0.015)
        )


def test_outlook_counts_wins_and_remaining_games_as_of_outlook_day(spark, data_dir):
    def run_reference_sql(name: str) -> list[dict]:
        return to_records(run_sql(data_dir, load_sql_statement(name)))

    teams_by_game = {
        (game["sport"], game["game_id"]): [game["home_nickname"], game["away_nickname"]]
        for game in run_reference_sql("named_games")
    }
    wins, remaining_games = Counter(), Counter()
    for result in run_reference_sql("final_scores"):
        teams = dict(
            zip(
                ("home", "away"),
                teams_by_game.get((result["sport"], result["game_id"]), ()),
            )
        )
        wins[result["sport"], teams.get(result["winner"])] += (
            result["game_day"] < defaults.OUTLOOK_DAY
        )
    for game in run_reference_sql("parse_game_dates"):
        teams = set(teams_by_game[game["sport"], game["game_id"]]) - {""}
        if len(teams) == 2 and (game["game_day"] or date.min) >= defaults.OUTLOOK_DAY:
            remaining_games.update((game["sport"], team) for team in teams)

    outlook_df = scores.season_outlook(spark, data_dir)
    actual = to_records(outlook_df)
    total_prob_by_pool = defaultdict(float)
    assert_shape("season_outlook", outlook_df, actual)
    for row in actual:
        total_prob_by_pool[row["sport"], row["pool"]] += row["first_chance"]
    assert all(total == pytest.approx(1) for total in total_prob_by_pool.values())
    assert sum(r["expected_wins"] - r["wins"] for r in actual) == pytest.approx(
        remaining_games.total() / 2
    )
    assert {tuple(row.values())[:5] for row in actual} == {
        (*team, row["pool"], wins[team], remaining_games[team])
        for row in run_reference_sql("connected_teams")
        for team in [(row["sport"], row["nickname"])]
    }
