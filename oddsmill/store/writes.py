"""Idempotent writes of batches of extracted records to the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from oddsmill.functions.lineage import write_order
from oddsmill.operators.ranges import compute_covering_ranges, is_in_ranges
from oddsmill.schemas import GAME_KEY_COLS, MLB, NFL
from oddsmill.sources.cleaning import parse_quote_values
from oddsmill.store.catalog import Store
from oddsmill.store.rules import winning_games
from oddsmill.store.table import Table

# Feed rank used in `write_order` for update batches. Regular feeds are ranked from 0.
_UPDATES_FEED_RANK = -1


def exclude_existing_rows(
    batch_df: DataFrame, existing_df: DataFrame, id_col: str
) -> DataFrame:
    """Return the rows of `batch_df` whose `id_col` value is not in `existing_df`.

    Ids increase over time, so Parquet statistics let the scan skip all row groups outside the few
    ranges that cover the batch. A redelivered old id adds only the range around it. The remaining
    ids are semi-joined with the batch first, so the existing data is not shuffled if the batch is
    small enough to broadcast.
    """
    return batch_df.join(
        _find_existing_ids(batch_df, existing_df, id_col), id_col, "left_anti"
    )


def get_distinct_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, id_col: str
) -> DataFrame:
    """Like `exclude_existing_rows`, but also deduplicate the batch on `id_col`."""
    existing_ids_df = _find_existing_ids(batch_df, existing_df, id_col)
    return batch_df.dropDuplicates([id_col]).join(existing_ids_df, id_col, "left_anti")


def _find_existing_ids(
    batch_df: DataFrame, existing_df: DataFrame, id_col: str
) -> DataFrame:
    candidates_df = existing_df.select(id_col).where(
        is_in_ranges(id_col, compute_covering_ranges(batch_df, id_col))
    )
    return candidates_df.join(
        batch_df.select(id_col).distinct(), id_col, "left_semi"
    ).distinct()


def remove_payloads(table: Table, payloads: DataFrame) -> None:
    """Delete the rows of the given payloads. The table is rewritten only if any rows match."""
    if not table.exists():
        return
    existing_df = table.read()
    ids_df = payloads.select("payload_id").distinct()
    if not existing_df.join(ids_df, "payload_id", "left_semi").isEmpty():
        table.load(existing_df.join(ids_df, "payload_id", "left_anti"))


def append_odds(store: Store, raw_quotes: DataFrame) -> None:
    """Parse and append the quotes with a new id, whether or not their lines changed.

    Values that cannot be parsed are kept in the stored row's `unparsed` map.
    """
    store.odds.append(
        parse_quote_values(get_distinct_new_rows(raw_quotes, store.odds.read(), "id"))
    )


def _prepare_game_records(
    store: Store, game_updates: DataFrame, sport: str
) -> DataFrame:
    records = game_updates.withColumn(
        "write_order", write_order("id", _UPDATES_FEED_RANK)
    )
    return records.where(col("sport") == sport).select(store.games.schema.names)


def insert_new_games(store: Store, game_updates: DataFrame) -> None:
    """Insert the first record of each new football game. Existing games are never updated."""
    store.games.insert(_prepare_game_records(store, game_updates, NFL))


def replace_games(store: Store, game_updates: DataFrame) -> None:
    """Upsert each baseball game's last record in full, so that a withdrawn pitcher is cleared.

    The batch always takes precedence over existing games; capture times only order the records
    within it. Only the buckets of its games are read and rewritten.
    """
    batch_df = _prepare_game_records(store, game_updates, MLB).withColumn(
        "is_new", lit(True)
    )

    def merge_batch(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(batch_df)
        return winning_games(combined_df, written=("is_new", "write_order"))

    store.games.rewrite(batch_df, merge_batch)


def merge_games(store: Store, records: DataFrame) -> None:
    """Upsert game records of both sports, ranking new and existing records by `write_order`.

    Baseball buckets are rewritten. New football games are appended, and a football bucket is
    rewritten only if a late-arriving record precedes the stored record for its game. Parquet
    statistics limit that check to files with captures at or after the batch's earliest.
    """
    is_football = col("sport") == NFL
    fetched_at = col("write_order.fetched_at")
    football_df = records.where(is_football)
    first_order_df = football_df.groupBy(*GAME_KEY_COLS).agg(
        F.min("write_order").alias("first_order")
    )
    min_fetched_at = football_df.select(F.min(fetched_at)).scalar()
    recent_df = store.games.read().where(is_football & (fetched_at >= min_fetched_at))
    superseded_df = recent_df.join(first_order_df, list(GAME_KEY_COLS)).where(
        col("first_order") < col("write_order")
    )
    update_keys_df = (
        records.where(~is_football)
        .select(*GAME_KEY_COLS)
        .union(superseded_df.select(*GAME_KEY_COLS))
    )
    store.games.absorb(records, update_keys_df)


def upsert_player_stats(store: Store, stat_updates: DataFrame) -> None:
    """Upsert the latest row per player and season, rewriting only the affected buckets.

    An id from the table's last full load is treated as a replay and skipped, even if its row has
    since been superseded.
    """
    table = store.player_stats
    table.merge(
        get_distinct_new_rows(stat_updates, table.read_as_loaded(), "id"),
        among=stat_updates,
    )
