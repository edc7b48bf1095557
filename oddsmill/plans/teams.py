"""Team-level aggregates, keyed by sport and nickname because full names vary between feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    nullif,
    struct,
    substring_index,
)

from oddsmill.functions.prices import fair_home, implied_probability, has_valid_prices
from oddsmill.operators.components import connected_components
from oddsmill.operators.ranking import repartition_for_ranking, last_per_key
from oddsmill.operators.skew import salted_join
from oddsmill.plans.games import add_nicknames, attach_teams
from oddsmill.schemas import GAME_KEY_COLS, get_snapshot_order_cols
from oddsmill.session import materialize


def team_key(nickname: str) -> Column:
    """Concatenate sport and nickname into a team key, or return null for an empty nickname."""
    return concat("sport", lit(" "), nullif(nickname, lit("")))


def split_team_key(key: str) -> list[Column]:
    """Split a team key into `sport` and `nickname`. Assumes nicknames contain no spaces."""
    nickname = substring_index(key, " ", -1)
    sport = left(key, length(key) - length(nickname) - 1)
    return [sport.alias("sport"), nickname.alias("nickname")]


def last_priced_games(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Return each game's latest snapshot with valid prices, adding nicknames and `fair_home`."""
    valid_odds = odds.where(has_valid_prices()).select(
        *GAME_KEY_COLS,
        *get_snapshot_order_cols(odds),
        "over_under",
        "moneyline_home",
        "moneyline_away",
    )
    repartitioned = repartition_for_ranking(valid_odds, GAME_KEY_COLS)
    latest = attach_teams(
        last_per_key(repartitioned, GAME_KEY_COLS, get_snapshot_order_cols(odds)), games
    )
    return add_nicknames(latest).withColumn("fair_home", fair_home())


def team_market_summary(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Summarize how often each team is the favourite and its market-implied expected wins."""

    def build_side_struct(side: str, opponent: str) -> Column:
        team_prob, opponent_prob = (
            implied_probability(f"moneyline_{name}") for name in (side, opponent)
        )
        return struct(
            col(f"{side}_nickname").alias("nickname"),
            lit(side == "home").alias("at_home"),
            (team_prob > opponent_prob).alias("is_favoured"),
            (team_prob / (team_prob + opponent_prob)).alias("chance"),
        )

    sides = array(build_side_struct("home", "away"), build_side_struct("away", "home"))
    return (
        last_priced_games(games, odds)
        .select("sport", "over_under", inline(sides))
        .where(col("nickname") != "")
        .groupBy("sport", "nickname")
        .agg(
            count("*").alias("appearances"),
            count_if("at_home").alias("home_games"),
            count_if("is_favoured").alias("favoured"),
            F.sum("chance").alias("expected_wins"),
            avg("over_under").alias("mean_total"),
        )
    )


def connected_teams(games: DataFrame) -> DataFrame:
    """Assign each team a `pool`: its connected component in the graph of matchups.

    Ratings are comparable only within a pool. Each pool is labelled with its minimum nickname.
    """
    home_key = team_key("home_nickname")
    away_key = team_key("away_nickname")
    edges = (
        add_nicknames(games)
        .select(
            least(home_key, away_key).alias("node"),
            greatest(home_key, away_key).alias("other"),
        )
        .distinct()
        .dropna()
    )
    components = connected_components(materialize(edges, "links"))
    teams = materialize(
        components.select(*split_team_key("node"), "component"), "teams"
    )
    pools = teams.groupBy("component").agg(
        F.min("nickname").alias("pool"), count("*").alias("pool_size")
    )
    return salted_join(teams, pools, ["component"], salt="nickname").drop("component")
