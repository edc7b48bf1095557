"""How the season is likely to end, if the remaining games go as the market's ratings suggest.

Expected wins are exact. Chances of first place come from playing the rest of the season many times.
The outcomes of two teams' games are drawn from a seed that follows from those games, so each team
can be played out in any task and still agrees with its opponents. A pool of any size is thus cut
into lots, which exchange only the best total of each trial and how many teams reach it.
"""

import sys
from collections.abc import Iterator
from datetime import UTC, date, datetime, time
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, when, xxhash64

from oddsmill.functions.prices import logistic
from oddsmill.models.ratings import add_log_odds, filter_valid_matchups, team_ratings
from oddsmill.operators.frames import union_by_name
from oddsmill.operators.skew import salted_join
from oddsmill.plans.games import add_game_day, add_nicknames, attach_teams
from oddsmill.plans.outcomes import final_scores
from oddsmill.plans.teams import connected_teams
from oddsmill.session import materialize

# Sent along with the tasks, so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A chance then has a standard error of at most 0.0035.
NUM_TRIALS = 20_000
# A task holds the totals of one lot: so many teams times the trials.
TEAMS_PER_BATCH = 256

_TEAM_KEY = ["sport", "nickname"]
_POOL_KEY = ["sport", "pool"]
_BATCH_KEY = [*_POOL_KEY, "lot"]
# For each trial, the best total and the number of teams that have it.
_LEADERS_SCHEMA = "sport string, pool string, leaders binary"


def season_outlook(
    games: DataFrame,
    odds: DataFrame,
    results: DataFrame,
    first_day: date,
    trials: int = NUM_TRIALS,
    teams_per_lot: int = TEAMS_PER_BATCH,
) -> DataFrame:
    """Each team's `wins` before `first_day`, its `games_left`, and what they should add up to.

    Ratings come from the prices before that day, UTC, and later scores are ignored. `first_chance`
    is the team's expected share of first place in its pool; teams that tie for it share equally.
    """
    known = odds.where(col("updated_at") < datetime.combine(first_day, time(), UTC))
    ratings = materialize(team_ratings(games, known), "ratings")
    remaining = add_game_day(games, first_day.year).where(col("game_day") >= first_day)
    rated = add_log_odds(filter_valid_matchups(remaining), ratings)
    fixtures = rated.withColumn("home_chance", logistic(col("log_odds")))

    finals = final_scores(results.where(col("game_day") < first_day))
    lead = col("home_score") - col("away_score")
    winner = when(lead > 0, col("home_nickname")).when(lead < 0, col("away_nickname"))
    wins = add_nicknames(attach_teams(finals, games)).groupBy(
        "sport", winner.alias("nickname")
    )
    standings = connected_teams(games).join(
        wins.agg(count("*").alias("wins")), _TEAM_KEY, "left"
    )
    return simulate_season(
        standings.fillna({"wins": 0}), fixtures, trials, teams_per_lot
    )


def simulate_season(
    standings: DataFrame,
    fixtures: DataFrame,
    trials: int = NUM_TRIALS,
    teams_per_lot: int = TEAMS_PER_BATCH,
) -> DataFrame:
    """The outlook from teams' `pool`, `pool_size` and `wins`, and each fixture's `home_chance`."""
    lots = ceil(col("pool_size") / teams_per_lot)
    standings = standings.withColumns(
        {"lots": lots, "lot": pmod(xxhash64("nickname"), lots)}
    )
    standings = materialize(standings, "standings")
    series = materialize(_group_fixtures(fixtures), "series")
    placed = salted_join(
        series, standings.select(*_TEAM_KEY, "pool", "lots", "lot"), _TEAM_KEY, "seed"
    )
    rows = union_by_name(standings, placed).fillna(0)

    def lead_lot(lot: pa.Table) -> pa.Table:
        _, totals = _simulate_win_totals(lot, trials)
        return _serialize_leaders(lot, _compute_leaders(totals))

    def lead_pool(of_lots: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = np.zeros((2, trials), np.int32)
        for batch in of_lots:
            leaders = _merge_leaders(
                [leaders, *map(_deserialize_leaders, batch["leaders"])]
            )
        yield from _serialize_leaders(pa.table(batch), leaders).to_batches()

    def share_first_place(lot: pa.Table, of_pool: pa.Table) -> pa.Table:
        teams, totals = _simulate_win_totals(lot, trials)
        best, tied = (
            _deserialize_leaders(of_pool["leaders"][0])
            if len(of_pool)
            else _compute_leaders(totals)
        )
        chances = [np.mean((total == best) / tied) for total in totals]
        return pa.table(
            [*map(list, zip(*teams)), chances], [*_TEAM_KEY, "first_chance"]
        )

    in_large_pool = col("lots") > 1
    of_lots = (
        rows.where(in_large_pool)
        .groupBy(_BATCH_KEY)
        .applyInArrow(lead_lot, _LEADERS_SCHEMA)
    )
    of_pools = materialize(
        of_lots.groupBy(_POOL_KEY).applyInArrow(lead_pool, _LEADERS_SCHEMA), "leaders"
    )
    waiting = standings.where(in_large_pool).select(_BATCH_KEY).distinct()
    told = materialize(
        salted_join(waiting, of_pools, _POOL_KEY, salt="lot"), "leaders-by-lot"
    )
    chances = (
        rows.groupBy(_BATCH_KEY)
        .cogroup(told.groupBy(_BATCH_KEY))
        .applyInArrow(
            share_first_place, "sport string, nickname string, first_chance double"
        )
    )

    own_chance = when(col("at_home"), col("home_chance")).otherwise(
        1 - col("home_chance")
    )
    expected = rows.groupBy(*_TEAM_KEY, "pool").agg(
        F.sum("wins").alias("wins"),
        F.sum("games").alias("games_left"),
        F.sum(col("wins") + col("games") * own_chance).alias("expected_wins"),
    )
    return expected.join(chances, _TEAM_KEY)


def _group_fixtures(fixtures: DataFrame) -> DataFrame:
    """Equal fixtures counted as `games`, once for each of the two teams, with their `seed`."""
    teams = ["home_nickname", "away_nickname"]
    counted = fixtures.groupBy("sport", *teams, "home_chance").agg(
        count("*").alias("games"), xxhash64("sport", F.min("game_id")).alias("seed")
    )
    sides = counted.unpivot(
        ["sport", "home_chance", "games", "seed"], teams, "side", "nickname"
    )
    return sides.withColumn("at_home", col("side") == "home_nickname").drop("side")


def _simulate_win_totals(lot: pa.Table, trials: int) -> tuple[list[tuple], np.ndarray]:
    """The lot's teams, and each one's wins in every trial."""
    teams, totals = [], []
    for team, rows in groupby(
        lot.sort_by("nickname").to_pylist(), itemgetter(*_TEAM_KEY)
    ):
        total = np.zeros(trials, np.int32)
        for row in rows:
            total += row["wins"]
            if games := row["games"]:
                draw = np.random.default_rng(row["seed"] % (1 << 64))
                home_wins = draw.binomial(games, row["home_chance"], trials)
                total += home_wins if row["at_home"] else games - home_wins
        teams.append(team)
        totals.append(total)
    return teams, np.stack(totals)


def _compute_leaders(totals: np.ndarray) -> np.ndarray:
    best = totals.max(axis=0)
    return np.stack([best, (totals == best).sum(axis=0)])


def _merge_leaders(leaders: list[np.ndarray]) -> np.ndarray:
    bests, ties = np.stack(leaders, axis=1)
    best = bests.max(axis=0)
    return np.stack([best, (ties * (bests == best)).sum(axis=0)])


def _serialize_leaders(rows: pa.Table, leaders: np.ndarray) -> pa.Table:
    return rows.select(_POOL_KEY)[:1].append_column(
        "leaders", [[leaders.astype(np.int32).tobytes()]]
    )


def _deserialize_leaders(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.int32).reshape(2, -1)
