"""Deduplication rules for records that share a key. No rule depends on arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, min_by, struct, when

from oddsmill.operators.ranking import last_per_key
from oddsmill.schemas import GAME_KEY_COLS, NFL, PLAYER_SEASON_KEY_COLS


def winning_games(
    records: DataFrame, written: Sequence[str] = ("write_order",)
) -> DataFrame:
    """Deduplicate to one whole record per game, preserving its nulls.

    Records are ordered by the `written` columns. Football keeps the first record. Baseball keeps
    the last, because its probable pitchers change until the game starts.
    """
    record = struct(*[name for name in records.columns if name not in GAME_KEY_COLS])
    sort_key = struct(*written)
    selected_record = when(col("sport") == NFL, min_by(record, sort_key)).otherwise(
        max_by(record, sort_key)
    )
    return (
        records.groupBy(*GAME_KEY_COLS)
        .agg(selected_record.alias("winner"))
        .select(*GAME_KEY_COLS, "winner.*")
    )


def winning_player_stats(records: DataFrame) -> DataFrame:
    """Return the latest record per player and season. All records with a null season are kept."""
    null_season_key = when(isnull("season"), struct("id", "write_order"))
    return last_per_key(
        records.withColumn("_itself", null_season_key),
        key=(*PLAYER_SEASON_KEY_COLS, "_itself"),
        order=("last_updated", "write_order", "id"),
    ).drop("_itself")
