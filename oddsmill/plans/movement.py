"""Line movement detection: compares each game's latest snapshot with the previous one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, inline, isnotnull, struct, when

from oddsmill.functions.lines import count_moved_lines, moved_lines
from oddsmill.operators.ranking import repartition_for_ranking, top_per_key
from oddsmill.plans.games import attach_teams
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_PROVIDER_KEY_COLS,
    LINE_COLS,
    TEAM_COLS,
    get_snapshot_order_cols,
)

_SHORT_NAMES = dict(zip(LINE_COLS, ("spread", "total", "home", "away")))


def games_with_history(odds: DataFrame, min_snapshots: int = 2) -> DataFrame:
    """Return the games with enough snapshots to track line movement."""
    return (
        odds.groupBy("sport", "game_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.min("updated_at").alias("first_updated"),
            F.max("updated_at").alias("last_updated"),
        )
        .where(col("snapshots") >= min_snapshots)
    )


def last_snapshots(
    odds: DataFrame, count: int = 2, by_provider: bool = False
) -> DataFrame:
    """Return the latest `count` snapshots per game, or game and provider; `recency` 1 is latest."""
    key = GAME_PROVIDER_KEY_COLS if by_provider else GAME_KEY_COLS
    order_cols = [*map(desc, get_snapshot_order_cols(odds))]
    latest_df = top_per_key(
        repartition_for_ranking(odds, key), key, order_cols, count, place="recency"
    )
    return latest_df.select(
        "sport", "game_id", "recency", "id", "provider", *LINE_COLS, "updated_at"
    )


def _get_last_two_snapshots(
    games: DataFrame, odds: DataFrame, by_provider: bool
) -> DataFrame:
    """Return the key, team names and two latest snapshots as `old` and `new` structs."""
    key = ["sport", "game_id"]
    if by_provider:
        key.append("provider")
        odds = odds.where(isnotnull("provider"))
    snapshot = struct(*LINE_COLS, "updated_at")
    old, new = (
        first(when(col("recency") == n, snapshot), ignorenulls=True) for n in (2, 1)
    )
    grouped = last_snapshots(odds, 2, by_provider).groupBy(*key)
    snapshot_pairs = attach_teams(
        grouped.agg(old.alias("old"), new.alias("new")), games
    )
    return snapshot_pairs.select(*key, *TEAM_COLS, "old", "new")


def line_movements(
    games: DataFrame, odds: DataFrame, by_provider: bool = False
) -> DataFrame:
    """Return one row per game whose latest snapshot moved a line, with all four lines old and new.

    Across providers, an apparent move may only reflect different pricing or formats.
    Set `by_provider` to compare snapshots within each provider instead.
    """
    old, new = col("old"), col("new")
    old_and_new_cols = {
        f"{prefix}_{suffix}": col(prefix)[line_col]
        for line_col, suffix in _SHORT_NAMES.items()
        for prefix in ("old", "new")
    }
    return (
        _get_last_two_snapshots(games, odds, by_provider)
        .withColumns(old_and_new_cols)
        .withColumns(
            {
                "lines_moved": count_moved_lines(old, new),
                "updated_at": new["updated_at"],
            }
        )
        .where(col("lines_moved") > 0)
        .drop("old", "new")
    )


def line_movement_details(
    games: DataFrame, odds: DataFrame, by_provider: bool = False
) -> DataFrame:
    """Return one row per line moved in the latest snapshot, with old and new values as strings."""
    moves = inline(moved_lines(col("old"), col("new")))
    return (
        _get_last_two_snapshots(games, odds, by_provider)
        .select("*", moves)
        .drop("old", "new")
    )
