"""Betting opportunities that arise from differences between providers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    max_by,
    min_by,
    signum,
    struct,
    try_divide,
    upper,
    when,
)

from oddsmill.functions.dates import HOUR, seconds_between
from oddsmill.functions.prices import fair_home, has_valid_prices
from oddsmill.operators.ranking import last_per_key
from oddsmill.operators.series import previous_non_null
from oddsmill.operators.skew import salted_join
from oddsmill.plans.history import opening_closing_lines, build_provider_series
from oddsmill.plans.market import add_spread_points, current_quotes
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_PROVIDER_KEY_COLS,
    NFL,
    get_snapshot_order_cols,
)
from oddsmill.session import materialize

# The most common margins of victory in football.
KEY_NUMBERS = (3, 7)


def total_middles(
    odds: DataFrame, min_scores: int = 1, max_age: int = 6 * HOUR
) -> DataFrame:
    """Find games in which the over at one provider and the under at another can both win.

    `winning_scores` counts the combined scores strictly between the two totals. Only quotes within
    `max_age` seconds of the game's latest quote are used. A total at least twice or at most half
    the game's median is dropped as a scraping error. Window partitions hold one row per provider.
    """
    game_window = Window.partitionBy(*GAME_KEY_COLS)
    total = col("over_under")
    # Misparsed totals are too large, so the lower of two middle values is the safer median.
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY over_under)").over(
        game_window
    )
    quote = struct("over_under", "provider")
    min_total = col("lowest.over_under")
    max_total = col("highest.over_under")
    return (
        current_quotes(odds)
        .withColumn(
            "age", seconds_between("updated_at", F.max("updated_at").over(game_window))
        )
        .where((col("age") <= max_age) & (total > 0))
        .withColumn("median", median)
        .where((total < 2 * col("median")) & (col("median") < 2 * total))
        .groupBy("sport", "game_id")
        .agg(F.min(quote).alias("lowest"), F.max(quote).alias("highest"))
        .select(
            "sport",
            "game_id",
            col("lowest.provider").alias("over_provider"),
            min_total.alias("over_total"),
            col("highest.provider").alias("under_provider"),
            max_total.alias("under_total"),
            (max_total - min_total).alias("width"),
            (ceil(max_total) - floor(min_total) - 1).alias("winning_scores"),
        )
        .where(col("winning_scores") >= min_scores)
    )


def _get_price_changes(odds: DataFrame) -> DataFrame:
    """Return each provider's first priced snapshot and every later one whose moneylines changed."""
    prices = struct("moneyline_home", "moneyline_away")
    return (
        build_provider_series(
            odds.where(has_valid_prices()),
            "moneyline_home",
            "moneyline_away",
            like=odds,
        )
        .scan(old=previous_non_null(prices))
        .rows.where(~prices.eqNullSafe(col("old")))
        .select(
            *GAME_PROVIDER_KEY_COLS,
            *get_snapshot_order_cols(odds),
            fair_home().alias("chance"),
        )
    )


def stale_quotes(
    odds: DataFrame, min_gap: float = 0.03, max_age: int = 6 * HOUR
) -> DataFrame:
    """Find prices that a provider left unchanged, even if republished, while competitors moved.

    A price is stale if, as of the game's latest priced snapshot, it has not changed for more than
    `max_age` seconds, and in that time the competitors' mean home win probability has moved by at
    least `min_gap`, ending at least that far beyond the provider's own. A competitor that started
    quoting later is measured from its first price.
    """
    order_cols = get_snapshot_order_cols(odds)
    changes = materialize(_get_price_changes(odds), "price-changes")
    latest_times = (
        odds.where(has_valid_prices())
        .groupBy(*GAME_KEY_COLS)
        .agg(F.max("updated_at").alias("now"))
    )
    unchanged_quotes = (
        last_per_key(changes, GAME_PROVIDER_KEY_COLS, order_cols)
        .join(latest_times, list(GAME_KEY_COLS))
        .select(
            *("sport", "game_id", "provider"),
            col("updated_at").alias("unchanged_since"),
            floor(seconds_between("updated_at", "now")).alias("age_seconds"),
            col("chance").alias("fair_home"),
        )
        .where(col("age_seconds") > max_age)
    )
    sort_key = struct(*order_cols)
    is_prior_quote = col("updated_at") <= col("unchanged_since")
    baseline_probability = coalesce(
        max_by("chance", when(is_prior_quote, sort_key)), min_by("chance", sort_key)
    )
    gap = col("market_fair_home") - col("fair_home")
    market_move = col("market_fair_home") - col("earlier_market_fair_home")
    return (
        salted_join(
            changes.withColumnRenamed("provider", "rival"),
            unchanged_quotes,
            GAME_KEY_COLS,
            salt="id",
        )
        .where(col("rival") != col("provider"))
        .groupBy(*unchanged_quotes.columns, "rival")
        .agg(
            baseline_probability.alias("earlier"),
            max_by("chance", sort_key).alias("current"),
        )
        .groupBy(*unchanged_quotes.columns)
        .agg(
            avg("earlier").alias("earlier_market_fair_home"),
            avg("current").alias("market_fair_home"),
        )
        .where((F.abs(gap) >= min_gap) & (signum(gap) * market_move >= min_gap))
    )


def provider_sharpness(games: DataFrame, odds: DataFrame, year: int) -> DataFrame:
    """Compare each provider's opening and closing home win probabilities with competitors' closes.

    The market's closing line is the best available estimate before the result is known. A provider
    with a large opening error is the one to bet with early.
    """
    game_window = Window.partitionBy(*GAME_KEY_COLS)
    close = col("close")
    competitor_close = try_divide(
        F.sum(close).over(game_window) - close, count(close).over(game_window) - 1
    )
    opening_error = col("open") - col("rivals_close")
    return (
        opening_closing_lines(games, odds, year)
        .withColumns(
            {
                stage: fair_home(f"{stage}_home", f"{stage}_away")
                for stage in ("open", "close")
            }
        )
        .withColumn("rivals_close", competitor_close)
        .where(opening_error.isNotNull())
        .groupBy("sport", "provider")
        .agg(
            count("*").alias("games"),
            avg(F.abs(opening_error)).alias("opening_error"),
            avg(opening_error).alias("opening_home_bias"),
            avg(F.abs(close - col("rivals_close"))).alias("closing_error"),
        )
    )


def _side_of_key_number(handicap_col: str) -> Column:
    return signum(col(handicap_col) - col("key_number"))


def key_number_moves(odds: DataFrame) -> DataFrame:
    """Find a provider's football handicap moves onto, off or through a key number of either sign.

    Half a point at a key number changes the outcome of far more bets than it does elsewhere.
    Handicaps are relative to `side`: 'away', or the favourite if the spread names it, as in
    'BIR -7'. A provider that switches notation is assumed to keep the same favourite.
    """
    football_odds = odds.where((col("sport") == NFL) & isnotnull("provider"))
    side = when(col("notation") == "away_line", "away").otherwise(upper("favourite"))
    line = coalesce("away_handicap", -col("points"))
    spread = struct(side.alias("side"), line.alias("line"))
    parsed_spreads = add_spread_points(football_odds).where(isnotnull("points"))

    old, new = col("old"), col("new")
    side_changed = old["side"] != new["side"]
    both_name_favourite = (old["side"] != "away") & (new["side"] != "away")
    old_handicap = (
        when(
            side_changed & (both_name_favourite | (new["line"] > 0)), F.abs(old["line"])
        )
        .when(side_changed, -F.abs(old["line"]))
        .otherwise(old["line"])
    )
    old_sign = _side_of_key_number("old_handicap")
    new_sign = _side_of_key_number("new_handicap")
    return (
        build_provider_series(parsed_spreads, spread.alias("new"), like=football_odds)
        .scan(old=previous_non_null(new))
        .rows.where(old != new)
        .select(
            *("id", "sport", "game_id", "provider", "updated_at"),
            coalesce(new["side"], old["side"]).alias("side"),
            old_handicap.alias("old_handicap"),
            new["line"].alias("new_handicap"),
            explode(lit([*KEY_NUMBERS, *(-n for n in KEY_NUMBERS)])).alias(
                "key_number"
            ),
        )
        .where(old_sign != new_sign)
        .withColumn(
            "move",
            when(new_sign == 0, "onto").when(old_sign == 0, "off").otherwise("through"),
        )
    )
