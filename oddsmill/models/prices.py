"""Price forecasting models. Each trains on data before a `cutoff` and avoids look-ahead bias."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    struct,
    try_divide,
)

from oddsmill.functions.dates import DAY, HOUR, seconds_between
from oddsmill.functions.prices import fair_home, implied_probability, logistic, logit
from oddsmill.models.linear import clamp, fit_least_squares, fit_logistic
from oddsmill.operators.series import Series, next_non_null, previous_non_null
from oddsmill.plans.history import home_prices, opening_closing_lines
from oddsmill.plans.market import add_spread_points
from oddsmill.plans.providers import add_standing_quotes
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_PROVIDER_KEY_COLS,
    NFL,
    get_snapshot_order_cols,
)
from oddsmill.session import materialize

_MIN_PROBABILITY = 1e-6
# The weight of a competitor's quote decays exponentially with its age, at this half-life.
_COMPETITOR_HALF_LIFE = 3 * HOUR
# Larger differences in log odds are nearly always prices read from another market.
_MAX_PLAUSIBLE_GAP = 0.3
# Larger handicaps are parsing errors and must not distort the fitted curve.
_MAX_HANDICAP = 35.0


def _clamp_probability(value: Column) -> Column:
    return clamp(value, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)


def _log_odds_gap(other: Column | str) -> Column:
    """Return `other` minus the row's `level` in log odds, clamped, or 0 if `other` is null."""
    return clamp(
        coalesce(other, "level") - col("level"), -_MAX_PLAUSIBLE_GAP, _MAX_PLAUSIBLE_GAP
    )


def _weighted_competitor_level() -> Column:
    """Return the recency-weighted mean log odds of the other providers' current quotes."""

    def accumulate(acc: Column, quote: Column) -> Column:
        weight = F.pow(
            0.5,
            seconds_between(quote["updated_at"], "updated_at") / _COMPETITOR_HALF_LIFE,
        )
        return array(acc[0] + weight * quote["level"], acc[1] + weight)

    competitor_quotes = F.filter("standing", lambda quote: quote["id"] != col("id"))
    return aggregate(
        competitor_quotes,
        lit([0.0, 0.0]),
        accumulate,
        lambda acc: try_divide(acc[0], acc[1]),
    )


def next_move_model(odds: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the `probability` that the home price `shortens`, for each snapshot preceding a move.

    Prices tend to drift toward competitors' quotes and even odds, and to reverse their last move.
    """
    log_odds = logit(implied_probability("moneyline_home")).alias("level")
    prices = home_prices(odds).select(
        *GAME_PROVIDER_KEY_COLS, *get_snapshot_order_cols(odds), "cents", log_odds
    )
    provider_history = Series.of(
        prices, GAME_PROVIDER_KEY_COLS, get_snapshot_order_cols(odds)
    ).scan(
        last_level=previous_non_null(col("level")),
        successor=next_non_null(struct("cents", "updated_at")),
    )
    price_change = nullif(col("successor.cents") - col("cents"), lit(0))
    snapshots = provider_history.rows.select(
        *GAME_PROVIDER_KEY_COLS,
        *get_snapshot_order_cols(odds),
        "level",
        "last_level",
        (price_change < 0).alias("shortens"),
        col("successor.updated_at").alias("moved_at"),
    )
    examples = (
        add_standing_quotes(
            materialize(snapshots, "price-steps"), ["level"], DAY, like=odds
        )
        .where(isnotnull("shortens"))
        .withColumn("rival_level", _weighted_competitor_level())
    )
    examples = materialize(examples.drop("standing"), "move-examples")

    is_football = (col("sport") == NFL).cast("double")
    features = {
        "level": col("level"),
        "football": is_football,
        "football_level": is_football * col("level"),
        "rival_gap": _log_odds_gap("rival_level"),
        "last_step": _log_odds_gap("last_level"),
    }
    model = fit_logistic(
        examples.where(col("moved_at") < cutoff), features, col("shortens")
    )
    probability = logistic(model.score()).alias("probability")
    return examples.where(col("updated_at") >= cutoff).select(
        "id", "sport", "game_id", "provider", "shortens", probability
    )


def closing_price_model(
    games: DataFrame, odds: DataFrame, year: int, cutoff: datetime
) -> DataFrame:
    """Forecast each provider's closing home win probability as of its opening line.

    The open-to-close drift is regressed on the opening probability and its difference from the
    mean of the opening lines posted so far.
    """
    opened_so_far = Window.partitionBy(*GAME_KEY_COLS).orderBy("opened_at")
    examples = (
        opening_closing_lines(games, odds, year)
        .withColumn("open_fair", fair_home("open_home", "open_away"))
        .withColumn("close_fair", fair_home("close_home", "close_away"))
        .withColumn("market_fair", avg("open_fair").over(opened_so_far))
        .where(col("closed_at") > col("opened_at"))
        .select(
            *GAME_PROVIDER_KEY_COLS,
            "open_fair",
            "close_fair",
            "market_fair",
            "start_ts",
        )
        .dropna(subset=["open_fair", "close_fair"])
    )
    examples = materialize(examples, "closing-examples")

    opening = col("open_fair")
    is_football = (col("sport") == NFL).cast("double")
    features = {
        "opening": opening,
        "football": is_football,
        "football_opening": is_football * opening,
        "market_gap": col("market_fair") - opening,
    }
    is_training = col("start_ts") < cutoff
    drift_model = fit_least_squares(
        examples.where(is_training), features, col("close_fair") - opening
    )
    predicted = _clamp_probability(opening + drift_model.score()).alias(
        "predicted_fair"
    )
    return examples.where(~is_training).select(
        "sport", "game_id", "provider", "open_fair", "close_fair", predicted
    )


def win_chance_from_spread(odds: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate the home win probability implied by each NFL handicap, even without moneylines.

    Fits a non-decreasing logistic curve to the mean probability for each handicap.
    """
    quotes = (
        add_spread_points(odds.where(col("sport") == NFL))
        .where(isnotnull("away_handicap"))
        .select(
            "id",
            "away_handicap",
            fair_home().alias("fair_home"),
            (col("updated_at") >= cutoff).alias("held_out"),
        )
    )
    by_handicap = (
        quotes.where(~col("held_out"))
        .groupBy("away_handicap")
        .agg(avg("fair_home").alias("chance"), count("fair_home").alias("quotes"))
    )
    probability = col("chance")
    model = fit_least_squares(
        materialize(by_handicap, "handicaps"),
        {"handicap": clamp(col("away_handicap"), -_MAX_HANDICAP, _MAX_HANDICAP)},
        label=logit(probability),
        weight=col("quotes") * probability * (1 - probability),
    )
    monotonic_model = replace(
        model, weights={name: max(w, 0.0) for name, w in model.weights.items()}
    )
    return quotes.withColumn(
        "predicted_fair_home", _clamp_probability(logistic(monotonic_model.score()))
    )
