"""Streaming queries that run until all available input files are processed.

Each query stores its output tables and checkpoints in `work_dir`, which defaults to a new scratch
directory. Rerunning with the same `work_dir` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, size

from oddsmill.queries.inputs import read_table
from oddsmill.schemas import ODDS_SCHEMA, PLAYER_STATS_SCHEMA
from oddsmill.session import new_scratch_path
from oddsmill.sources.tables import table_path
from oddsmill.store.catalog import init_tables
from oddsmill.streaming import alerts, ingest, pitchers, summaries
from oddsmill.streaming.batches import StreamConfig, read_stream


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), name)


def _resolve_workspace(
    spark: SparkSession, work_dir: str | None
) -> tuple[str, StreamConfig]:
    """Return the output table root and a stream config with the checkpoint location."""
    base_dir = work_dir or new_scratch_path(spark, "stream")
    return f"{base_dir}/tables", StreamConfig(f"{base_dir}/progress")


def stream_append_odds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each incoming quote to the odds table exactly once and return the appended rows."""
    root, config = _resolve_workspace(spark, work_dir)
    init_tables(spark, root, start_from=data_dir)
    odds_table = ingest.stream_append_odds(
        _read_table_stream(spark, data_dir, "raw_quotes"), root, config
    ).odds
    is_from_raw_quotes = isnotnull("unparsed")
    return odds_table.read().where(is_from_raw_quotes).select(ODDS_SCHEMA.names)


def stream_player_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of batter rows into player_stats."""
    root, config = _resolve_workspace(spark, work_dir)
    init_tables(spark, root, start_from=data_dir)
    store = ingest.stream_player_stats(
        _read_table_stream(spark, data_dir, "stat_updates"), root, config
    )
    return store.player_stats.read().select(PLAYER_STATS_SCHEMA.names)


def stream_live_board(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the board of latest lines from a stream of snapshots."""
    odds_stream = _read_table_stream(spark, data_dir, "odds")
    games_df = read_table(spark, data_dir, "games")
    return summaries.stream_live_board(
        odds_stream, games_df, *_resolve_workspace(spark, work_dir)
    ).read()


def stream_movement_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever an incoming snapshot changes one of its provider's lines.

    Snapshots are processed in id order. Input files may not be in that order, so all new files are
    read in a single micro-batch.
    """
    odds_stream = read_stream(
        spark, table_path(data_dir, "odds"), "odds", bytes_per_batch=None
    )
    return alerts.stream_movement_alerts(
        odds_stream, *_resolve_workspace(spark, work_dir)
    ).read()


def stream_quote_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each provider's quote volume and empty quotes over a one-hour sliding window."""
    odds_stream = _read_table_stream(spark, data_dir, "odds")
    return summaries.stream_quote_volume(
        odds_stream, *_resolve_workspace(spark, work_dir)
    ).read()


def stream_polling_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each game's quotes into periods of continuous polling."""
    odds_stream = _read_table_stream(spark, data_dir, "odds")
    sessions_df = summaries.stream_polling_sessions(
        odds_stream, *_resolve_workspace(spark, work_dir)
    ).read()
    return sessions_df.withColumn("providers", size("providers"))


def stream_quotes_with_pitchers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming MLB quote with the pitchers listed as of its capture time."""
    quotes_stream, updates_stream = (
        _read_table_stream(spark, data_dir, name)
        for name in ("raw_quotes", "game_updates")
    )
    enriched_table = pitchers.stream_quotes_with_pitchers(
        quotes_stream, updates_stream, *_resolve_workspace(spark, work_dir)
    )
    return enriched_table.read().drop("fetch_day", "listed_at")
