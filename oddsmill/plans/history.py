"""Per-provider line analysis over the full odds history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    signum,
    struct,
    when,
    zeroifnull,
)

from oddsmill.functions.dates import utc_day
from oddsmill.functions.lines import moved_lines
from oddsmill.functions.prices import cents, is_valid_price
from oddsmill.operators.ranking import first_per_key, top_per_key
from oddsmill.operators.series import (
    Series,
    next_non_null,
    previous_non_null,
    sum_before,
)
from oddsmill.operators.skew import salted_join
from oddsmill.plans.games import attach_teams, parse_game_dates
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_PROVIDER_KEY_COLS,
    LINE_COLS,
    TEAM_COLS,
    get_snapshot_order_cols,
)


def home_prices(odds: DataFrame) -> DataFrame:
    """Keep snapshots with a provider and a valid home price, and add that price in `cents`."""
    valid_odds = odds.where(isnotnull("provider") & is_valid_price("moneyline_home"))
    return valid_odds.withColumn("cents", cents("moneyline_home"))


def build_provider_series(
    df: DataFrame, *columns: Column | str, like: DataFrame
) -> Series:
    """Build an ordered series of `columns` per game and provider. `like` is the source of `df`."""
    order_cols = get_snapshot_order_cols(df)
    return Series.of(
        df.select(*GAME_PROVIDER_KEY_COLS, *order_cols, *columns),
        GAME_PROVIDER_KEY_COLS,
        order_cols,
        like,
    )


def get_price_moves(odds: DataFrame, *extra_cols: str) -> Series:
    """Return the snapshots where a provider's home price changed, with the delta `move_cents`."""
    return (
        build_provider_series(home_prices(odds), "cents", *extra_cols, like=odds)
        .scan(old_cents=previous_non_null(col("cents")))
        .with_columns(move_cents=col("cents") - col("old_cents"))
        .where(col("move_cents") != 0)
    )


def line_change_history(odds: DataFrame) -> DataFrame:
    """Return one row per line change between a provider's consecutive snapshots."""
    series = build_provider_series(
        odds.where(isnotnull("provider")), *LINE_COLS, like=odds
    )
    return (
        series.scan(old=previous_non_null(struct(*LINE_COLS, "updated_at")))
        .rows.select("*", inline(moved_lines(col("old"), struct(*LINE_COLS))))
        .select(
            "id",
            "line_name",
            "sport",
            "game_id",
            "provider",
            "old_value",
            "new_value",
            col("old.updated_at").alias("previous_at"),
            "updated_at",
        )
    )


def line_intervals(odds: DataFrame) -> DataFrame:
    """Return the intervals during which all four of a provider's lines were unchanged.

    Only the first row of each interval and the last row of each series are kept. Snapshot counts
    are derived from their positions, so a long interval is never shuffled into a single partition.
    """
    lines = struct(*LINE_COLS)
    boundaries = (
        build_provider_series(odds, *LINE_COLS, like=odds)
        .scan(
            old=previous_non_null(lines),
            earlier=sum_before(lit(1)),
            next_id=next_non_null(col("id")),
        )
        .with_columns(
            is_start=~lines.eqNullSafe(col("old")), position=zeroifnull("earlier")
        )
        .where(col("is_start") | isnull("next_id"))
        .drop("old", "earlier", "next_id")
        .scan(next=next_non_null(struct("is_start", "position", "updated_at")))
    )
    has_next_interval = col("next.is_start")
    end_position = when(has_next_interval, col("next.position")).otherwise(
        coalesce("next.position", "position") + 1
    )
    return boundaries.rows.where("is_start").select(
        col("id").alias("first_id"),
        "sport",
        "game_id",
        "provider",
        *LINE_COLS,
        col("updated_at").alias("valid_from"),
        when(has_next_interval, col("next.updated_at")).alias("valid_to"),
        (end_position - col("position")).alias("snapshots"),
    )


def pregame_odds(games: DataFrame, odds: DataFrame, year: int) -> DataFrame:
    """Add the game's `start_ts` and keep snapshots with a provider taken at or before it."""
    start_times = parse_game_dates(games, year).select(*GAME_KEY_COLS, "start_ts")
    quotes = odds.where(isnotnull("provider"))
    quotes_with_start = salted_join(
        quotes, start_times, GAME_KEY_COLS, salt="id", like=odds
    )
    return quotes_with_start.where(col("updated_at") <= col("start_ts"))


def opening_closing_lines(games: DataFrame, odds: DataFrame, year: int) -> DataFrame:
    """Return each provider's first (opening) and last (closing) pregame lines for each game."""
    line_cols_by_suffix = {
        "total": "over_under",
        "home": "moneyline_home",
        "away": "moneyline_away",
    }
    snapshot = struct(*get_snapshot_order_cols(odds), *line_cols_by_suffix.values())
    open_close_df = (
        pregame_odds(games, odds, year)
        .groupBy(*GAME_PROVIDER_KEY_COLS, "start_ts")
        .agg(
            F.min(snapshot).alias("open"),
            F.max(snapshot).alias("close"),
            count("*").alias("snapshots"),
        )
    )
    return open_close_df.select(
        "sport",
        "game_id",
        "provider",
        "start_ts",
        col("open.updated_at").alias("opened_at"),
        col("close.updated_at").alias("closed_at"),
        *[
            col(prefix)[line_col].alias(f"{prefix}_{suffix}")
            for suffix, line_col in line_cols_by_suffix.items()
            for prefix in ("open", "close")
        ],
        "snapshots",
    )


def daily_price_bars(odds: DataFrame) -> DataFrame:
    """Compute the open, high, low and close of each provider's home moneyline per UTC day."""
    price = col("moneyline_home")
    sort_key = struct(*get_snapshot_order_cols(odds))
    bar_aggs = {
        "open_price": min_by(price, sort_key),
        "high_price": F.max(price),
        "low_price": F.min(price),
        "close_price": max_by(price, sort_key),
        "snapshots": count("*"),
    }
    return (
        home_prices(odds)
        .groupBy(*GAME_PROVIDER_KEY_COLS, utc_day("updated_at").alias("quote_day"))
        .agg(*[expr.alias(name) for name, expr in bar_aggs.items()])
        .select("sport", "game_id", "provider", "quote_day", *bar_aggs)
    )


def biggest_movers(games: DataFrame, odds: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` games per sport and UTC day by largest home price move at any provider."""
    abs_move_desc = -F.abs("move_cents")
    moves = (
        daily_price_bars(odds)
        .withColumn("move_cents", cents("close_price") - cents("open_price"))
        .where(col("move_cents") != 0)
        .select(*GAME_PROVIDER_KEY_COLS, "quote_day", "move_cents")
    )
    largest_moves = first_per_key(
        moves, (*GAME_KEY_COLS, "quote_day"), (abs_move_desc, "provider")
    )
    ranked = top_per_key(
        attach_teams(largest_moves, games),
        ("quote_day", "sport"),
        (abs_move_desc, "game_id"),
        top_n,
    )
    return ranked.select(
        "sport", "quote_day", "place", "game_id", *TEAM_COLS, "provider", "move_cents"
    )


def line_reversals(odds: DataFrame) -> DataFrame:
    """Return the home price moves that reversed the direction of the provider's previous move."""
    series = get_price_moves(odds).drop("cents", "old_cents")
    moves = series.scan(
        before=previous_non_null(struct("move_cents", "updated_at"))
    ).rows
    return moves.where(signum("move_cents") != signum("before.move_cents")).select(
        "id",
        "sport",
        "game_id",
        "provider",
        "updated_at",
        "move_cents",
        col("before.move_cents").alias("previous_move_cents"),
        col("before.updated_at").alias("previous_move_at"),
    )
