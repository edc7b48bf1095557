"""Queries that write to a store. They use a scratch store and never modify `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, map_keys

from oddsmill.operators.frames import union_by_name
from oddsmill.queries.inputs import read_table
from oddsmill.schemas import (
    GAME_DETAIL_COLS,
    MLB,
    NFL,
    ODDS_SCHEMA,
    PITCHER_COLS,
    PLAYER_STATS_SCHEMA,
)
from oddsmill.session import new_scratch_path
from oddsmill.sources import cleaning
from oddsmill.store import catalog, writes
from oddsmill.store.catalog import Store, create_scratch_store


def _row_counts(store: Store, phase: str) -> list[DataFrame]:
    return [
        table.read().agg(
            lit(phase).alias("phase"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for name, table in store.tables.items()
    ]


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts after store creation, loading, reinitialization and a stats reset."""
    root = new_scratch_path(spark, "store")
    store = catalog.init_tables(spark, root)
    count_dfs = _row_counts(store, "created")
    for name, table in store.tables.items():
        table.load(read_table(spark, data_dir, name))
    count_dfs += _row_counts(store, "loaded")
    count_dfs += _row_counts(catalog.init_tables(spark, root), "rerun")
    count_dfs += _row_counts(
        catalog.init_tables(spark, root, reset_stats=True), "reset"
    )
    return union_by_name(*count_dfs)


def store_and_scan_odds(
    spark: SparkSession, data_dir: str, sport: str = NFL
) -> DataFrame:
    """Write the odds partitioned by sport and day, then read back only one sport's partitions."""
    store = Store(spark, new_scratch_path(spark, "store"))
    store.odds.load(read_table(spark, data_dir, "odds"))
    return catalog.scan_table(spark, store.root, "odds", sport).select(
        *ODDS_SCHEMA.names, "snapshot_day"
    )


def type_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw quote's total and moneylines, and list the columns that failed to parse."""
    line_cols = ("over_under", "moneyline_home", "moneyline_away")
    quotes_df = (
        read_table(spark, data_dir, "raw_quotes")
        .select("id", *line_cols, "fetched_at")
        .distinct()
    )
    unparsed_keys = map_keys("unparsed").alias("unparsed")
    return cleaning.parse_quote_values(quotes_df).select(
        "id", *line_cols, unparsed_keys
    )


def append_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw quotes to the odds table, skipping replayed records, and return the full table."""
    store = create_scratch_store(spark, data_dir)
    writes.append_odds(store, read_table(spark, data_dir, "raw_quotes"))
    return store.odds.read().select(ODDS_SCHEMA.names)


def _read_merged_games(store: Store, sport: str) -> DataFrame:
    games_df = store.games.read().where(col("sport") == sport)
    return games_df.select(
        "game_id", *GAME_DETAIL_COLS, col("write_order.source_id").alias("update_id")
    )


def insert_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge NFL game records, keeping the earliest record per game, and return the NFL games."""
    store = create_scratch_store(spark, data_dir)
    writes.insert_new_games(store, read_table(spark, data_dir, "game_updates"))
    return _read_merged_games(store, NFL).drop(*PITCHER_COLS)


def replace_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert MLB game records, keeping the latest record per game, and return the MLB games."""
    store = create_scratch_store(spark, data_dir)
    writes.replace_games(store, read_table(spark, data_dir, "game_updates"))
    return _read_merged_games(store, MLB)


def upsert_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batter rows by player and season, and return the full table."""
    store = create_scratch_store(spark, data_dir)
    writes.upsert_player_stats(store, read_table(spark, data_dir, "stat_updates"))
    return store.player_stats.read().select(PLAYER_STATS_SCHEMA.names)
