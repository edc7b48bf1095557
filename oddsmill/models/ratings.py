"""Team strengths and the home advantage, as the market's latest prices imply them."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    inline,
    lead,
    lit,
    log,
    log1p,
    max_by,
    pmod,
    signum,
    struct,
    trunc,
    xxhash64,
    zeroifnull,
)

from oddsmill.functions.dates import week_start
from oddsmill.functions.prices import fair_home, has_valid_prices, logistic, logit
from oddsmill.operators.components import connected_components
from oddsmill.operators.equations import solve_linear_systems
from oddsmill.operators.skew import MAX_SLICES, join_bounded_lookup, salted_join
from oddsmill.plans.games import add_nicknames, attach_teams
from oddsmill.plans.outcomes import final_scores
from oddsmill.plans.teams import last_priced_games, split_team_key, team_key
from oddsmill.schemas import GAME_KEY_COLS, get_snapshot_order_cols
from oddsmill.session import materialize

PAIRINGS_PER_BLOCK = 1_000_000


def team_ratings(
    games: DataFrame, odds: DataFrame, pairings_per_block: int = PAIRINGS_PER_BLOCK
) -> DataFrame:
    """Each team's `strength` and its sport's `home_factor`, both as multipliers of the odds.

    A game's log odds are fitted as home edge + home rating - away rating, by least squares with
    a unit penalty on each rating. The ratings are linear in the edge, so two systems with the
    same matrix are solved, one for the prices and one for playing at home, and the edge follows.
    """
    return _fit_ratings(last_priced_games(games, odds), pairings_per_block)


def filter_valid_matchups(games: DataFrame) -> DataFrame:
    """The games whose two nicknames are neither blank nor equal, with those nicknames."""
    home = col("home_nickname")
    away = col("away_nickname")
    return add_nicknames(games).where((home != "") & (away != "") & (home != away))


def add_log_odds(
    games: DataFrame, ratings: DataFrame, league: str = "sport"
) -> DataFrame:
    """Add the home side's `log_odds` by its `league`'s ratings. An unrated team is average."""
    edges = ratings.select(league, "home_factor").distinct()
    rated = salted_join(games, edges, [league], salt="game_id", how="left")
    for side in ("home", "away"):
        team = [league, f"{side}_nickname"]
        strengths = ratings.select(league, "nickname", "strength").toDF(
            *team, f"{side}_strength"
        )
        rated = salted_join(
            rated, strengths, team, salt="game_id", how="left", like=games
        )
    edge, own, other = (
        zeroifnull(log(name))
        for name in ("home_factor", "home_strength", "away_strength")
    )
    return rated.select(*games.columns, (edge + own - other).alias("log_odds"))


def ratings_backtest(
    games: DataFrame, odds: DataFrame, results: DataFrame
) -> DataFrame:
    """For each final score, the home chance that the ratings gave when its week began.

    Those are the `team_ratings` of the odds before that Monday, UTC; no score enters them. A team
    that was unrated then counts as average. A tie is an `outcome` of a half. Each week of a sport
    is rated as if it were a sport of its own, so that one job solves all weeks side by side.
    """
    league = concat_ws(" ", "week_start", "sport")
    finals = materialize(
        filter_valid_matchups(attach_teams(final_scores(results), games))
        .withColumn("week_start", trunc("game_day", "week"))
        .withColumn("league", league),
        "finals",
    )
    priced = add_nicknames(attach_teams(_prices_by_week(odds, finals), games))
    ratings = _fit_ratings(priced.withColumn("sport", league)).withColumnRenamed(
        "sport", "league"
    )
    rated = add_log_odds(finals, materialize(ratings, "weekly-ratings"), "league")
    log_odds = col("log_odds")
    outcome = (signum(col("home_score") - col("away_score")) + 1) / 2
    return rated.select(
        *("sport", "game_id", "game_day", "week_start"),
        logistic(log_odds).alias("predicted_home"),
        outcome.alias("outcome"),
        (log1p(exp(log_odds)) - outcome * log_odds).alias("log_loss"),
    )


def _prices_by_week(odds: DataFrame, finals: DataFrame) -> DataFrame:
    """Each game's last `fair_home` before every `week_start` on which its sport has finals.

    The history is first reduced to a row per game and week, and the calendar bounds the weeks.
    """
    weeks = finals.groupBy("sport").agg(collect_set("week_start").alias("weeks"))
    next_quoted = lead("quoted").over(
        Window.partitionBy(*GAME_KEY_COLS).orderBy("quoted")
    )
    closes = (
        odds.where(has_valid_prices())
        .groupBy(*GAME_KEY_COLS, week_start("updated_at").alias("quoted"))
        .agg(
            max_by(fair_home(), struct(*get_snapshot_order_cols(odds))).alias(
                "fair_home"
            )
        )
        .withColumn("next_quoted", next_quoted)
    )
    standing = F.filter(
        "weeks",
        lambda week: (week > col("quoted")) & (week <= coalesce("next_quoted", week)),
    )
    return salted_join(closes, weeks, ["sport"], salt="game_id", like=odds).select(
        *GAME_KEY_COLS, "fair_home", explode(standing).alias("week_start")
    )


def _fit_ratings(
    priced_games: DataFrame, pairings_per_block: int = PAIRINGS_PER_BLOCK
) -> DataFrame:
    pairings = materialize(_aggregate_pairings(priced_games), "pairings")
    teams = _assign_team_blocks(pairings, pairings_per_block)
    targets = teams.unpivot(
        ["node", "block"], ["favour", "hosting"], "system", "target"
    )
    parts = (
        solve_linear_systems(
            materialize(_build_normal_matrix(pairings, teams), "matrix"), targets
        )
        .groupBy("node")
        .pivot("system", ["favour", "hosting"])
        .sum("solution")
        .toDF("node", "from_prices", "from_hosting")
    )
    fitted = materialize(
        teams.join(parts, "node").select("*", *split_team_key("node")), "ratings"
    )

    hosting = col("hosting")
    edge = F.sum(col("home_favour") - hosting * col("from_prices")) / F.sum(
        col("games") / 2 - hosting * col("from_hosting")
    )
    edges = fitted.groupBy("sport").agg(edge.alias("edge"))
    return salted_join(fitted, edges, ["sport"], salt="node").select(
        "sport",
        "nickname",
        "games",
        exp(col("from_prices") - col("edge") * col("from_hosting")).alias("strength"),
        exp("edge").alias("home_factor"),
    )


def _aggregate_pairings(priced_games: DataFrame) -> DataFrame:
    """Per team and opponent: games, log odds in its `favour`, and home less away games."""
    home = team_key("home_nickname")
    away = team_key("away_nickname")
    sides = array(
        struct(home.alias("node"), away.alias("other"), lit(1.0).alias("side")),
        struct(away.alias("node"), home.alias("other"), lit(-1.0).alias("side")),
    )
    side, log_odds = col("side"), col("log_odds")
    return (
        priced_games.select(logit(col("fair_home")).alias("log_odds"), inline(sides))
        .where(col("node") != col("other"))
        .groupBy("node", "other")
        .agg(
            count("*").alias("games"),
            F.sum(side * log_odds).alias("favour"),
            F.sum(greatest(side, lit(0.0)) * log_odds).alias("home_favour"),
            F.sum(side).alias("hosting"),
        )
    )


def _assign_team_blocks(pairings: DataFrame, pairings_per_block: int) -> DataFrame:
    """Each team's totals and `block`. A pool of teams that fits a block is never split."""
    totals = [
        F.sum(name).alias(name)
        for name in ("games", "favour", "home_favour", "hosting")
    ]
    teams = pairings.groupBy("node").agg(count("*").alias("opponents"), *totals)
    teams = teams.join(connected_components(pairings.select("node", "other")), "node")
    teams = materialize(teams, "teams")

    cores = pairings.sparkSession.sparkContext.defaultParallelism
    total = pairings.count()
    # With at most so many blocks, the pools that need several are few enough to broadcast.
    block_size = max(pairings_per_block, total / MAX_SLICES)
    large_pools = (
        teams.groupBy(col("component").alias("_match"))
        .agg(ceil(F.sum("opponents") / block_size).alias("pieces"))
        .where(col("pieces") > 1)
        .toArrow()
    )
    piece = lit(0)
    if large_pools.num_rows:
        pieces = teams.sparkSession.createDataFrame(large_pools)
        teams = join_bounded_lookup(teams, pieces, col("component"))
        piece = pmod(xxhash64("node"), "pieces")
    blocks = max(cores, math.ceil(2 * total / block_size))
    return teams.withColumn("block", pmod(xxhash64("component", piece), blocks))


def _build_normal_matrix(pairings: DataFrame, teams: DataFrame) -> DataFrame:
    blocks = teams.select("node", "block")
    diagonal = teams.select("node", col("node").alias("other"), col("games") + 1.0)
    entries = pairings.select("node", "other", (-col("games")).alias("weight")).union(
        diagonal
    )
    in_rows = salted_join(entries, blocks, ["node"], salt="other", like=pairings)
    other_blocks = blocks.toDF("other", "other_block")
    return salted_join(in_rows, other_blocks, ["other"], salt="node", like=pairings)
