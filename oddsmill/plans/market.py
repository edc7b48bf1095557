"""Market analytics: implied probabilities, spreads, consensus lines and best available prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    isnotnull,
    log,
    log1p,
    lower,
    median,
    struct,
    substring_index,
    trim,
    when,
)

from oddsmill.functions import prices
from oddsmill.functions.numbers import normalize_minus_signs
from oddsmill.operators.frames import with_column_evaluated_once
from oddsmill.operators.ranking import repartition_for_ranking, last_per_key
from oddsmill.plans.games import attach_teams
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_PROVIDER_KEY_COLS,
    TEAM_COLS,
    get_snapshot_order_cols,
)

_POINTS_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_HANDICAP_PATTERN = rf"\A(?:[+-]|\S++ -){_POINTS_PATTERN}\z"
# Tokens the feeds use for a spread of zero.
_PICK_EM_TOKENS = ("pk", "even")

# Enough iterations to reach full double precision over the whole range of 32-bit prices.
_NEWTON_STEPS = 5


def implied_probabilities(odds: DataFrame) -> DataFrame:
    """Compute win probabilities, with and without the overround, for validly priced snapshots."""
    return odds.where(prices.has_valid_prices()).select(
        "id",
        "sport",
        "game_id",
        "provider",
        "updated_at",
        prices.implied_probability("moneyline_home").alias("implied_home"),
        prices.implied_probability("moneyline_away").alias("implied_away"),
        prices.overround().alias("overround"),
        prices.fair_home().alias("fair_home"),
    )


def power_fair_prices(odds: DataFrame) -> DataFrame:
    """Remove the overround by raising both implied probabilities to the power that sums them to 1.

    The logs of the fair probabilities p and 1 - p have the same ratio as the logs of the implied
    probabilities. The log of that ratio is nearly linear in the log odds of p, so a few Newton
    iterations solve for it within the scan, without a shuffle.
    """
    log_home = log(prices.implied_probability("moneyline_home"))
    log_away = log(prices.implied_probability("moneyline_away"))
    df = odds.where(prices.has_valid_prices()).select(
        "id",
        (log_home + log_away).alias("log_both"),
        log(log_away / log_home).alias("target"),
    )
    log_odds = col("log_odds")
    neg_log_home = col("home_surprise")
    neg_log_away = col("away_surprise")
    neg_log_probs = {
        "home_surprise": log1p(exp(-log_odds)),
        "away_surprise": log1p(exp(log_odds)),
    }
    derivative = exp(-neg_log_home) / neg_log_away + exp(-neg_log_away) / neg_log_home
    next_log_odds = (
        log_odds - (log(neg_log_away / neg_log_home) - col("target")) / derivative
    )
    df = df.withColumn("log_odds", col("target"))
    for _ in range(_NEWTON_STEPS):
        df = df.withColumns(neg_log_probs).withColumn("log_odds", next_log_odds)
    return df.withColumns(neg_log_probs).select(
        "id",
        (-(neg_log_home + neg_log_away) / col("log_both")).alias("exponent"),
        exp(-neg_log_home).alias("fair_home"),
        exp(-neg_log_away).alias("fair_away"),
    )


def add_spread_points(odds: DataFrame) -> DataFrame:
    """Parse the spread text into `notation`, `points`, `away_handicap` and `favourite` columns.

    Sportsbook pages list the away team's handicap first, e.g. '+7 | 47.5'. Scoreboards name the
    favourite, e.g. 'BIR -7', using an abbreviation that does not indicate home or away.
    """
    first_field = normalize_minus_signs(trim(substring_index("spread_details", "|", 1)))
    text, notation = col("_text"), col("notation")
    notation_expr = (
        when(lower(text).isin(*_PICK_EM_TOKENS), "level")
        .when(~text.rlike(_HANDICAP_PATTERN), "unknown")
        .when(text.contains(" "), "favourite")
        .when(text.isNotNull(), "away_line")
    )
    parsed_points = substring_index(text, " ", -1).try_cast("double")
    signed_points = when(notation == "level", 0.0).when(
        notation != "unknown", parsed_points
    )
    spread_cols = {
        "points": F.abs(signed_points),
        "away_handicap": when(notation != "favourite", signed_points),
        "favourite": when(notation == "favourite", substring_index(text, " ", 1)),
    }
    classified = with_column_evaluated_once(
        odds.withColumn("_text", first_field), "notation", notation_expr
    )
    return classified.withColumns(spread_cols).drop("_text")


def current_quotes(odds: DataFrame) -> DataFrame:
    """Return each provider's latest total and moneylines for each game."""
    quotes = odds.where(isnotnull("provider")).select(
        *GAME_PROVIDER_KEY_COLS,
        *get_snapshot_order_cols(odds),
        "over_under",
        "moneyline_home",
        "moneyline_away",
    )
    repartitioned = repartition_for_ranking(quotes, GAME_PROVIDER_KEY_COLS)
    return last_per_key(
        repartitioned, GAME_PROVIDER_KEY_COLS, get_snapshot_order_cols(odds)
    )


def consensus_lines(odds: DataFrame) -> DataFrame:
    """Aggregate current quotes per game: median, min and max total, and median fair probability."""
    return (
        current_quotes(odds)
        .groupBy("sport", "game_id")
        .agg(
            count("*").cast("int").alias("providers"),
            median("over_under").alias("median_total"),
            F.min("over_under").alias("min_total"),
            F.max("over_under").alias("max_total"),
            median(prices.fair_home()).alias("median_fair_home"),
        )
    )


def _best_offer(odds: DataFrame, side: str) -> Column:
    price = col(f"moneyline_{side}")
    offer = struct(price.alias("price"), *get_snapshot_order_cols(odds), "provider")
    return F.max(when(prices.is_valid_price(price), offer)).alias(side)


def best_prices(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Return the best current price and its provider per game and side. Newer quotes win ties."""
    sides = ("home", "away")
    best_offers = (
        current_quotes(odds)
        .groupBy(*GAME_KEY_COLS)
        .agg(*(_best_offer(odds, side) for side in sides))
    )
    offer_cols = [
        col(side)[field].alias(alias_template.format(side))
        for side in sides
        for field, alias_template in (
            ("price", "best_{}"),
            ("provider", "{}_provider"),
            ("updated_at", "{}_quoted_at"),
        )
    ]
    return attach_teams(best_offers, games).select(
        "sport", "game_id", *TEAM_COLS, *offer_cols
    )
