"""Provider comparisons over time: margins, arbitrage, price gaps, steam moves and lead-lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    avg,
    col,
    collect_set,
    count,
    explode,
    flatten,
    isnotnull,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from oddsmill.functions.dates import HOUR, MINUTE, seconds_between, week_start
from oddsmill.functions.prices import cents, has_valid_prices, is_valid_price, overround
from oddsmill.operators.series import IS_REPLICA_COL
from oddsmill.operators.skew import salted_join
from oddsmill.operators.timeline import (
    BLOCK_COL,
    assign_time_blocks,
    add_latest_per_member,
)
from oddsmill.plans.history import home_prices, get_price_moves
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_PROVIDER_KEY_COLS,
    get_snapshot_order_cols,
)
from oddsmill.session import materialize

STEAM_WINDOW_SECONDS = 10 * MINUTE


def provider_margins(odds: DataFrame) -> DataFrame:
    """Compute each provider's weekly overround, averaging per game first to weight games equally."""
    per_game = (
        odds.where(isnotnull("provider") & has_valid_prices())
        .groupBy(*GAME_PROVIDER_KEY_COLS, week_start("updated_at").alias("week_start"))
        .agg(count("*").alias("snapshots"), avg(overround()).alias("overround"))
    )
    return per_game.groupBy("sport", "provider", "week_start").agg(
        F.sum("snapshots").alias("snapshots"),
        count("*").alias("games"),
        avg("overround").alias("mean_overround"),
        F.min("overround").alias("min_overround"),
        F.max("overround").alias("max_overround"),
    )


def add_standing_quotes(
    snapshots: DataFrame, value_cols: list[str], max_age: int, like: DataFrame
) -> DataFrame:
    """Add a `standing` array with the game's current quotes as of each snapshot.

    A provider's standing quote is its latest snapshot up to and including this one, if at most
    `max_age` seconds older. It contains `updated_at`, `id` and the `value_cols`. `like` is the odds
    table that the snapshots come from.
    """
    with_latest = add_latest_per_member(
        snapshots,
        GAME_KEY_COLS,
        "provider",
        get_snapshot_order_cols(snapshots),
        value_cols,
        like,
    )
    cutoff = timestamp_micros(unix_micros("updated_at") - max_age * 1_000_000)
    fresh_quotes = F.filter("standing", lambda quote: quote["updated_at"] >= cutoff)
    return with_latest.select(*snapshots.columns, fresh_quotes.alias("standing"))


def _explode_competitors(df: DataFrame) -> DataFrame:
    """Explode `standing` into a `rival` column, excluding the row's own provider."""
    return df.withColumn("rival", explode("standing")).where(
        col("rival.provider") != col("provider")
    )


def arbitrage_history(odds: DataFrame, max_age: int = 10 * MINUTE) -> DataFrame:
    """Find every snapshot at which the best standing home and away prices guaranteed a profit."""
    snapshots = odds.where(isnotnull("provider")).select(
        *GAME_PROVIDER_KEY_COLS,
        *get_snapshot_order_cols(odds),
        when(is_valid_price("moneyline_home"), col("moneyline_home")).alias("home"),
        when(is_valid_price("moneyline_away"), col("moneyline_away")).alias("away"),
    )
    best_prices = add_standing_quotes(
        snapshots, ["home", "away"], max_age, like=odds
    ).withColumns(
        {
            "best_home": array_max("standing.home"),
            "best_away": array_max("standing.away"),
        }
    )
    return best_prices.where(cents("best_home") + cents("best_away") > 0).select(
        "id",
        "sport",
        "game_id",
        "updated_at",
        "best_home",
        "best_away",
        (1 / overround("best_home", "best_away")).alias("payout"),
    )


def provider_price_gaps(odds: DataFrame, max_age: int = HOUR) -> DataFrame:
    """Compare each provider's home price with each competitor's standing price, in cents."""
    prices = (
        home_prices(odds)
        .groupBy(*GAME_PROVIDER_KEY_COLS, "updated_at", "cents")
        .agg(
            F.max(struct(*get_snapshot_order_cols(odds)[1:])).alias("turn"),
            count("*").alias("copies"),
        )
    )
    with_latest = add_latest_per_member(
        prices,
        GAME_KEY_COLS,
        "provider",
        ["updated_at"],
        ["turn", "provider", "cents"],
        like=odds,
    )
    gap = col("cents") - col("rival.cents")
    weight = col("copies")
    return (
        _explode_competitors(with_latest)
        .where(seconds_between("rival.updated_at", "updated_at") <= max_age)
        .groupBy("sport", "provider", col("rival.provider").alias("other_provider"))
        .agg(
            F.sum(weight).alias("comparisons"),
            (F.sum(gap * weight) / F.sum(weight)).alias("mean_gap"),
            (F.sum(F.abs(gap) * weight) / F.sum(weight)).alias("mean_abs_gap"),
            F.max(F.abs(gap)).alias("max_abs_gap"),
        )
    )


def get_directional_moves(odds: DataFrame) -> DataFrame:
    """Return home price moves, each with the side it moves `toward` and that side's `price`.

    A falling home price is a move toward the home side.
    """
    is_toward_home = col("move_cents") < 0
    price = when(is_toward_home, col("moneyline_home")).otherwise(col("moneyline_away"))
    return get_price_moves(odds, "moneyline_home", "moneyline_away").rows.select(
        *GAME_PROVIDER_KEY_COLS,
        *get_snapshot_order_cols(odds),
        when(is_toward_home, "home").otherwise("away").alias("toward"),
        "move_cents",
        price.alias("price"),
    )


def steam_moves(
    odds: DataFrame, window_seconds: int = STEAM_WINDOW_SECONDS, min_providers: int = 3
) -> DataFrame:
    """Find moves that at least `min_providers` made in the same direction within `window_seconds`."""
    moves = materialize(
        get_directional_moves(odds).drop("move_cents", "price"), "moves"
    )
    return filter_steam_moves(moves, window_seconds, min_providers).select(
        "id", "sport", "game_id", "provider", "updated_at", "toward", "providers"
    )


def filter_steam_moves(
    moves: DataFrame, window_seconds: int = STEAM_WINDOW_SECONDS, min_providers: int = 3
) -> DataFrame:
    """Filter `get_directional_moves` output to steam moves, adding how many `providers` moved."""
    event_key_cols = (*GAME_KEY_COLS, "toward", "updated_at")
    move_events = moves.groupBy(*event_key_cols).agg(
        collect_set("provider").alias("movers")
    )
    trailing_window = (
        Window.partitionBy(*GAME_KEY_COLS, "toward", BLOCK_COL)
        .orderBy(unix_micros("updated_at"))
        .rangeBetween(-window_seconds * 1_000_000, Window.currentRow)
    )
    recent_providers = array_distinct(
        flatten(collect_set("movers").over(trailing_window))
    )
    steam_events = (
        assign_time_blocks(move_events, "updated_at", window_seconds)
        .withColumn("providers", size(recent_providers))
        .where(~col(IS_REPLICA_COL) & (col("providers") >= min_providers))
    )
    return salted_join(
        moves,
        steam_events.select(*event_key_cols, "providers"),
        event_key_cols,
        salt="id",
    )


def provider_lead_lag(odds: DataFrame, window_seconds: int = 6 * HOUR) -> DataFrame:
    """Measure how often, and how soon, each provider's moves are followed by each other provider.

    Moves are sorted in reverse time order, so a competitor's `standing` entry is its next move.
    """
    moves = (
        get_directional_moves(odds)
        .groupBy(*GAME_PROVIDER_KEY_COLS, "toward", "updated_at")
        .agg(count("*").alias("moves"))
        .withColumn("backward_time", -unix_micros("updated_at"))
    )
    moves = materialize(moves, "moves")
    with_next_moves = add_latest_per_member(
        moves,
        (*GAME_KEY_COLS, "toward"),
        "provider",
        order=["backward_time"],
        value=["updated_at", "provider"],
        like=moves,
        strictly_before=True,
    )
    delay = seconds_between("updated_at", "rival.updated_at")
    follower_stats = (
        _explode_competitors(with_next_moves)
        .where(delay <= window_seconds)
        .groupBy("sport", "provider", col("rival.provider").alias("follower"))
        .agg(
            F.sum("moves").alias("followed"),
            F.sum(delay * col("moves")).alias("delays"),
        )
    )
    leader_counts = moves.groupBy("sport", "provider").agg(
        F.sum("moves").alias("leader_moves")
    )
    return follower_stats.join(leader_counts, ["sport", "provider"]).select(
        "sport",
        col("provider").alias("leader"),
        "follower",
        "leader_moves",
        "followed",
        (col("delays") / col("followed")).alias("mean_delay_seconds"),
    )
