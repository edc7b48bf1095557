"""Incremental aggregations over a stream of odds snapshots, each maintained in a table.

Each micro-batch is aggregated independently and merged under its batch ID, so replays are idempotent.
Partial aggregates for the same game or window are combined, so late data corrects earlier results.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    isnotnull,
    lit,
    window,
)

from oddsmill.functions.dates import MINUTE, period_index, seconds_between
from oddsmill.functions.lines import has_no_lines
from oddsmill.operators.ranking import last_per_key
from oddsmill.plans.games import attach_teams
from oddsmill.schemas import GAME_KEY_COLS, LINE_COLS, SNAPSHOT_ORDER_COLS, TEAM_COLS
from oddsmill.store.merged import MergedTable
from oddsmill.store.table import DataFrameTransform
from oddsmill.streaming.batches import BATCHES_PER_REWRITE, StreamConfig


def _stream_summary(
    odds: DataFrame,
    summarise: DataFrameTransform,
    combine: DataFrameTransform,
    path: str,
    stream_config: StreamConfig,
) -> MergedTable:
    table = MergedTable(
        odds.sparkSession,
        path,
        summarise(odds).schema,
        rule=combine,
        rewrite_every=BATCHES_PER_REWRITE,
    )
    stream_config.run(
        odds, lambda rows, batch_id: table.merge(summarise(rows), batch_id)
    )
    return table


def _get_latest_per_game(rows: DataFrame) -> DataFrame:
    latest = last_per_key(
        rows, GAME_KEY_COLS, SNAPSHOT_ORDER_COLS, total=F.sum("snapshots")
    )
    return latest.drop("snapshots").withColumnRenamed("total", "snapshots")


def stream_live_board(
    odds: DataFrame, games: DataFrame, path: str, stream_config: StreamConfig
) -> MergedTable:
    """Maintain the latest snapshot and the snapshot count for each known game at `path`."""

    def summarise(rows: DataFrame) -> DataFrame:
        latest = attach_teams(
            _get_latest_per_game(rows.withColumn("snapshots", lit(1))), games
        )
        return latest.select(
            "sport",
            "game_id",
            *TEAM_COLS,
            "id",
            "provider",
            *LINE_COLS,
            "updated_at",
            "snapshots"
        )

    return _stream_summary(odds, summarise, _get_latest_per_game, path, stream_config)


def _aggregate_periods(rows: DataFrame) -> DataFrame:
    return rows.groupBy("period_start", "sport", "provider").agg(
        F.sum("snapshots").alias("snapshots"),
        F.sum("empty_snapshots").alias("empty_snapshots"),
        F.max("last_updated").alias("last_updated"),
    )


def stream_quote_volume(
    odds: DataFrame,
    path: str,
    stream_config: StreamConfig,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> MergedTable:
    """Maintain total and empty snapshot counts per sport, provider and sliding window."""

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.where(isnotnull("provider")).select(
            window("updated_at", window_duration, slide_duration)["start"].alias(
                "period_start"
            ),
            "sport",
            "provider",
            lit(1).cast("long").alias("snapshots"),
            has_no_lines().cast("long").alias("empty_snapshots"),
            col("updated_at").alias("last_updated"),
        )

    return _stream_summary(odds, summarise, _aggregate_periods, path, stream_config)


def _build_partial_sessions(rows: DataFrame, max_pause: int) -> DataFrame:
    """Pre-aggregate snapshots into one partial session per game and `max_pause`-second bucket.

    No gap within a bucket can exceed `max_pause`, so all of its rows belong to the same session.
    """
    return (
        rows.groupBy(
            "sport", "game_id", period_index("updated_at", max_pause).alias("period")
        )
        .agg(
            F.min("updated_at").alias("session_start"),
            F.max("updated_at").alias("session_end"),
            count("*").alias("snapshots"),
            collect_set("provider").alias("providers"),
        )
        .drop("period")
    )


def _merge_sessions(pieces: DataFrame, max_pause: int) -> DataFrame:
    """Merge partial sessions that overlap or are at most `max_pause` seconds apart.

    Each game has at most one partial session per time bucket and micro-batch.
    """
    game_window = Window.partitionBy(*GAME_KEY_COLS).orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        game_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "after_pause", seconds_between(max_prev_end, "session_start") > max_pause
        )
        .withColumn("session", count_if("after_pause").over(game_window))
        .groupBy("sport", "game_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("snapshots").alias("snapshots"),
            array_distinct(flatten(collect_set("providers"))).alias("providers"),
        )
    )


def stream_polling_sessions(
    odds: DataFrame,
    path: str,
    stream_config: StreamConfig,
    max_pause: int = 30 * MINUTE,
) -> MergedTable:
    """Sessionize each game's snapshots, starting a new session after a gap over `max_pause` seconds.

    `providers` lists the session's distinct providers. A late row may extend a session or merge two.
    """
    summarise = partial(_build_partial_sessions, max_pause=max_pause)
    combine = partial(_merge_sessions, max_pause=max_pause)
    return _stream_summary(odds, summarise, combine, path, stream_config)
