"""Queries on captured payloads. Ingestion uses a scratch store and never modifies `data_dir`."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddsmill.plans import games, refresh, retraction
from oddsmill.queries import defaults
from oddsmill.queries.inputs import read_table
from oddsmill.schemas import GAME_DETAIL_COLS, LINE_COLS, PLAYER_STATS_SCHEMA, TEAM_COLS
from oddsmill.session import new_scratch_path
from oddsmill.sources import feeds, leaderboard, sportsbook
from oddsmill.store.catalog import Store, create_scratch_store
from oddsmill.store.table import publish

log = logging.getLogger(__name__)

_ELEMENT_KEY = ("payload_id", "pos")
_PAIR_KEY = ("payload_id", "table_idx", "pair_idx")
_BASEBALL_GAME_COLUMNS = ("game_id", *GAME_DETAIL_COLS)
_FOOTBALL_GAME_COLUMNS = ("game_id", "start_time", "game_date", *TEAM_COLS)
_QUOTE_COLUMNS = ("provider", *LINE_COLS, "updated_at")


def _build_refreshed_store(
    spark: SparkSession, data_dir: str, only_feed: str | None = None
) -> tuple[Store, refresh.RefreshResult]:
    store = create_scratch_store(spark, data_dir)
    return store, refresh.refresh(
        store, read_table(spark, data_dir, "payloads"), only_feed
    )


def _game_outcomes(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    payloads = read_table(spark, data_dir, "payloads")
    return refresh.refresh(
        create_scratch_store(spark, data_dir), payloads, feed
    ).game_outcomes()


def mlb_schedule_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge captured MLB schedules into games, and return each record's merge outcome."""
    outcomes = _game_outcomes(spark, data_dir, "mlb_schedule")
    return outcomes.select(*_ELEMENT_KEY, *_BASEBALL_GAME_COLUMNS, "status", "outcome")


def mlb_sportsbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest MLB odds pages into games and odds, and return each record's merge outcome."""
    outcomes = _game_outcomes(spark, data_dir, "mlb_sportsbook")
    return outcomes.select(
        *_PAIR_KEY, *_BASEBALL_GAME_COLUMNS, *_QUOTE_COLUMNS, "outcome"
    ).drop("spread_details")


def mlb_leaderboard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert captured batter leaderboards into player_stats, and return that table."""
    store, _ = _build_refreshed_store(spark, data_dir, "mlb_leaderboard")
    return store.player_stats.read().select(PLAYER_STATS_SCHEMA.names).drop("id")


def nfl_sportsbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest NFL odds pages into games and odds, and return each record's merge outcome."""
    outcomes = _game_outcomes(spark, data_dir, "nfl_sportsbook")
    return outcomes.select(
        *_PAIR_KEY, *_FOOTBALL_GAME_COLUMNS, *_QUOTE_COLUMNS, "outcome"
    )


def nfl_scoreboard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest NFL scoreboards into games and odds, and return each event's merge outcome."""
    outcomes = _game_outcomes(spark, data_dir, "nfl_scoreboard")
    return outcomes.select(
        *_ELEMENT_KEY, *_FOOTBALL_GAME_COLUMNS, *_QUOTE_COLUMNS, "outcome"
    )


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all five feeds into the three tables, and return the games with snapshot counts."""
    store, _ = _build_refreshed_store(spark, data_dir)
    return refresh.refreshed_games(store)


def refresh_then_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all five feeds, then read every game's current lines from the updated tables."""
    store, _ = _build_refreshed_store(spark, data_dir)
    return refresh.current_lines(store)


def retract_payloads(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.RETRACTION_FIRST_DAY,
    last_day: date = defaults.RETRACTION_LAST_DAY,
) -> DataFrame:
    """Ingest all five feeds, roll back the payloads in a date range, and count the changed rows."""
    store, refresh_result = _build_refreshed_store(spark, data_dir)
    payloads = read_table(spark, data_dir, "payloads")
    return retraction.retract_payloads(
        store, payloads, first_day, last_day, refresh_result.accepted
    )


def schedule_window(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.SCHEDULE_START,
    end: date | None = None,
) -> DataFrame:
    """Return the MLB games scheduled in a date range, with their latest pitchers and status."""
    return games.schedule_window(read_table(spark, data_dir, "payloads"), start, end)


def sportsbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the team rows from captured sportsbook pages, with lines and prices as displayed."""
    return sportsbook.sportsbook_rows(read_table(spark, data_dir, "payloads"))


def leaderboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the complete batter rows from captured leaderboards, as text cells."""
    rows = leaderboard.extract_leaderboard_rows(read_table(spark, data_dir, "payloads"))
    return rows.select(*_ELEMENT_KEY, "fetched_at", "player_name", "cells")


def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected payloads and records to a quarantine table, with the rejection reason."""
    records = feeds.extract_records(read_table(spark, data_dir, "payloads"))
    return publish(
        feeds.rejected_records(records), output or new_scratch_path(spark, "rejected")
    )


def field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field that failed in each rejected JSON record, and parse errors in the rest."""
    return feeds.field_faults(read_table(spark, data_dir, "payloads"))


def ingest_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total and accepted records per payload section, and log the totals per feed."""
    records = feeds.extract_records(read_table(spark, data_dir, "payloads"))
    counts = publish(
        feeds.compute_ingest_counts(records),
        output or new_scratch_path(spark, "counts"),
    )
    for totals in feeds.aggregate_counts_by_feed(counts).collect():
        log.info("%s: %d payloads, %d sections, %d seen, %d kept", *totals)
    return counts
