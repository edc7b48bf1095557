"""Streaming ingestion into the store.

These jobs reuse the batch jobs' write logic, which is idempotent and independent of arrival order,
so the resulting tables match a single batch run however the input is split.
"""

from pyspark.sql import DataFrame, SparkSession

from oddsmill.plans.refresh import refresh
from oddsmill.store.catalog import Store
from oddsmill.store.writes import append_odds, upsert_player_stats
from oddsmill.streaming.batches import (
    BATCHES_PER_REWRITE,
    BYTES_PER_BATCH,
    StreamConfig,
    read_stream,
)


def refresh_incremental(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    stream_config: StreamConfig,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    consumed: str | None = None,
) -> Store:
    """Ingest newly arrived payload files into the store under `root`.

    If a `consumed` directory is given, `landing_dir` retains only the last batch and newer files.
    Spark still records every file name in the checkpoint. To discard that log, switch to a new
    checkpoint directory: the last batch is then reprocessed, which is a no-op.
    """
    store = Store(spark, root, BATCHES_PER_REWRITE)
    payloads = read_stream(
        spark, landing_dir, "payloads", files_per_batch, bytes_per_batch, consumed
    )
    stream_config.run(payloads, lambda batch_df, _: refresh(store, batch_df))
    return store


def stream_append_odds(
    raw_quotes: DataFrame, root: str, stream_config: StreamConfig
) -> Store:
    """Append streaming quotes to the odds table, dropping duplicates however late they arrive."""
    store = Store(raw_quotes.sparkSession, root, BATCHES_PER_REWRITE)
    stream_config.run(raw_quotes, lambda batch_df, _: append_odds(store, batch_df))
    return store


def stream_player_stats(
    stat_updates: DataFrame, root: str, stream_config: StreamConfig
) -> Store:
    """Upsert streaming batter stats into the store. A late row never overwrites a newer one."""
    store = Store(stat_updates.sparkSession, root, BATCHES_PER_REWRITE)
    stream_config.run(
        stat_updates, lambda batch_df, _: upsert_player_stats(store, batch_df)
    )
    return store
