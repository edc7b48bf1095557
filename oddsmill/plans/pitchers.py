"""Changes of probable starting pitchers and their impact on prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, struct, when

from oddsmill.functions.dates import DAY, TBD, period_index, seconds_between
from oddsmill.operators.series import Series, previous_non_null
from oddsmill.operators.skew import salted_join
from oddsmill.operators.timeline import as_of_join
from oddsmill.plans.games import add_game_day
from oddsmill.plans.history import home_prices
from oddsmill.schemas import MLB, PITCHER_COLS, get_snapshot_order_cols
from oddsmill.session import materialize

# How long a pitcher listing is considered valid, in seconds.
LISTING_TTL = DAY


def pitcher_changes(game_updates: DataFrame, year: int) -> DataFrame:
    """Return every update whose pitcher for a side differs from the last one named for that side."""
    key_cols = ("game_id", "game_day", "side")
    order_cols = ("fetched_at", "id")
    named_pitchers = (
        add_game_day(game_updates.where(col("sport") == MLB), year)
        .where(isnotnull("game_day"))
        .withColumnsRenamed({"home_pitcher": "home", "away_pitcher": "away"})
        .unpivot(
            ["game_id", "game_day", *order_cols],
            ["home", "away"],
            "side",
            "new_pitcher",
        )
        .where(~col("new_pitcher").isin("", TBD))
    )
    listings = Series.of(
        named_pitchers.distinct(), key_cols, order_cols, like=named_pitchers
    )
    return (
        listings.scan(old_pitcher=previous_non_null(col("new_pitcher")))
        .rows.where(col("old_pitcher") != col("new_pitcher"))
        .select(
            "id",
            "side",
            "game_id",
            "game_day",
            "old_pitcher",
            "new_pitcher",
            col("fetched_at").alias("changed_at"),
        )
    )


def pitcher_change_impact(
    game_updates: DataFrame, odds: DataFrame, year: int, window_seconds: int = DAY
) -> DataFrame:
    """Return each provider's home price and total just before and just after each pitcher change.

    Both quotes must be within `window_seconds` of the change.
    """
    changes = pitcher_changes(game_updates, year).select(
        col("id").alias("change_id"),
        "side",
        "game_id",
        col("changed_at").alias("updated_at"),
    )
    changes = materialize(changes, "pitcher-changes")
    prices = home_prices(odds.where(col("sport") == MLB)).select(
        *("game_id", "provider", "updated_at", "moneyline_home", "over_under", "cents"),
        struct(*get_snapshot_order_cols(odds)[1:]).alias("turn"),
    )

    # Only providers that quoted in a change's period or the previous one can have a prior price.
    period = period_index("updated_at", window_seconds)
    active_providers = prices.select(
        "game_id", "provider", explode(array(period, period + 1)).alias("period")
    ).distinct()
    probes = salted_join(
        changes.withColumn("period", period),
        active_providers,
        ("game_id", "period"),
        salt="change_id",
    )
    changes_with_prices = as_of_join(
        materialize(probes, "price-probes"),
        prices,
        key=("game_id", "provider"),
        time="updated_at",
        tiebreak="turn",
        ties_before=False,
    )
    return (
        changes_with_prices.where(
            seconds_between("before.updated_at", "updated_at") <= window_seconds
        )
        .where(seconds_between("updated_at", "after.updated_at") <= window_seconds)
        .select(
            "change_id",
            "side",
            "provider",
            "game_id",
            col("updated_at").alias("changed_at"),
            col("before.moneyline_home").alias("home_before"),
            col("after.moneyline_home").alias("home_after"),
            col("before.over_under").alias("total_before"),
            col("after.over_under").alias("total_after"),
            (col("after.cents") - col("before.cents")).alias("move_cents"),
        )
    )


def tag_with_pitchers(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the pitchers from the game's latest listing as of each quote, unless it had expired.

    `update_id` and `listed_at` identify that listing.
    """
    events = listings.select("game_id", "fetched_at", "id", *PITCHER_COLS)
    matched = as_of_join(
        quotes, events, key=["game_id"], time="fetched_at", tiebreak="id"
    )
    is_within_ttl = seconds_between("before.fetched_at", "fetched_at") <= LISTING_TTL
    listing = when(is_within_ttl, col("before"))
    return matched.select(
        *quotes.columns,
        listing["id"].alias("update_id"),
        *[listing[pitcher_col].alias(pitcher_col) for pitcher_col in PITCHER_COLS],
        listing["fetched_at"].alias("listed_at"),
    )
