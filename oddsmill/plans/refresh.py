"""Ingest captured payloads into the store."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from oddsmill.functions.dates import utc_day
from oddsmill.operators.ranking import repartition_for_ranking, last_per_key
from oddsmill.plans.games import attach_teams, add_odds_summary
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_DETAIL_COLS,
    LINE_COLS,
    NFL,
    TEAM_COLS,
    get_snapshot_order_cols,
)
from oddsmill.session import materialize, run_concurrently
from oddsmill.sources.feeds import FEEDS, extract_records, rejected_records
from oddsmill.sources.payloads import is_accepted
from oddsmill.store.catalog import Store
from oddsmill.store.writes import merge_games, remove_payloads, exclude_existing_rows

log = logging.getLogger(__name__)

UNKNOWN_FEEDS = "unknown"


class FeedCounts(NamedTuple):
    """Record counts for one feed: accepted, accepted with a quote, and rejected."""

    kept: int
    quotes: int
    rejected: int


@dataclass(frozen=True)
class RefreshResult:
    """Per-feed counts, accepted records, and the games table before and after a refresh."""

    counts: dict[str, FeedCounts]
    accepted: DataFrame
    games_before: DataFrame
    games_after: DataFrame

    def game_outcomes(self) -> DataFrame:
        """Return the accepted game records with their merge `outcome`.

        The record selected for a new game is 'inserted'. For football, all others are 'ignored'.
        For baseball, the record that overwrote an existing game is 'replaced', and the rest are
        'superseded'.
        """
        is_football = col("sport") == NFL
        matched_outcome = when(is_football, "ignored").otherwise("replaced")
        existing_games = self.games_before.select(
            *GAME_KEY_COLS, matched_outcome.alias("outcome")
        )
        merged_outcomes = (
            self.games_after.where(isnotnull("write_order"))
            .join(existing_games, list(GAME_KEY_COLS), "left")
            .select(
                "write_order", coalesce("outcome", lit("inserted")).alias("outcome")
            )
        )
        discarded_outcome = when(is_football, "ignored").otherwise("superseded")
        return (
            self.accepted.where(isnotnull("game_id"))
            .join(merged_outcomes, "write_order", "left")
            .withColumn("outcome", coalesce("outcome", discarded_outcome))
        )


def refresh(
    store: Store, payloads: DataFrame, only_feed: str | None = None
) -> RefreshResult:
    """Ingest payloads from all feeds, or just `only_feed`, into games, odds and player_stats.

    Invalid records and payloads are quarantined in rejected_records and do not affect valid ones.
    Each table write is atomic and idempotent, so rerunning an interrupted refresh completes it
    without creating duplicates.
    """
    records = materialize(extract_records(payloads, only_feed).drop("cells"), "records")
    accepted = records.where(is_accepted())
    counts = _count_by_feed(records)
    games_before = store.games.read()

    writers = {
        "games": partial(merge_games, store),
        "odds": lambda df: store.odds.append(find_new_quotes(store, df)),
        "player_stats": store.player_stats.merge,
    }
    write_tasks = [partial(remove_payloads, store.retracted_payloads, records)]
    for table, write in writers.items():
        feeds = [
            name for name, n in counts.items() if n.kept and table in FEEDS[name].tables
        ]
        if feeds:
            write_tasks.append(partial(write, accepted.where(col("feed").isin(feeds))))
    if any(n.rejected for n in counts.values()):
        write_tasks.append(partial(_quarantine_rejected_records, store, records))
    run_concurrently(store.spark, *write_tasks)

    for name, n in counts.items():
        log.info("%s: %d records kept, %d of them quotes; %d rejected", name, *n)
    return RefreshResult(counts, accepted, games_before, store.games.read())


def _count_by_feed(records: DataFrame) -> dict[str, FeedCounts]:
    feed = when(col("feed").isin(*FEEDS), col("feed")).otherwise(UNKNOWN_FEEDS)
    is_quote = is_accepted() & col("has_quote")
    totals = records.groupBy(feed).agg(
        count_if(is_accepted()), count_if(is_quote), count("reason")
    )
    return {name: FeedCounts(*counts) for name, *counts in sorted(totals.collect())}


def find_new_quotes(store: Store, records: DataFrame) -> DataFrame:
    """Return quotes from payloads not yet in odds, scanning only the days they were captured."""
    quotes = records.where("has_quote")
    days = [day for (day,) in quotes.select(utc_day("updated_at")).distinct().collect()]
    existing_odds = store.odds.read().where(col("snapshot_day").isin(days))
    existing_ids = existing_odds.select(
        col("write_order.source_id").alias("payload_id")
    )
    return exclude_existing_rows(quotes, existing_ids, "payload_id")


def _quarantine_rejected_records(store: Store, records: DataFrame) -> None:
    table = store.rejected_records
    table.append(
        exclude_existing_rows(rejected_records(records), table.read(), "payload_id")
    )


def refreshed_games(store: Store) -> DataFrame:
    """Return each stored game with its source feed, snapshot count and latest snapshot time."""
    games = store.games.read().select(
        "sport",
        "game_id",
        *GAME_DETAIL_COLS,
        coalesce("feed", lit("stored")).alias("written_by")
    )
    return add_odds_summary(games, store.odds.read())


def current_lines(store: Store) -> DataFrame:
    """Return the latest stored snapshot per game, flagged `refreshed` if it came from a payload.

    Ties within the same second are broken in favour of the later write.
    """
    quote_cols = ("provider", *LINE_COLS, "updated_at")
    odds = store.odds.read().select(*GAME_KEY_COLS, *quote_cols, "write_order", "id")
    latest = last_per_key(
        repartition_for_ranking(odds, GAME_KEY_COLS),
        GAME_KEY_COLS,
        get_snapshot_order_cols(odds),
    )
    return attach_teams(latest, store.games.read()).select(
        "sport",
        "game_id",
        *TEAM_COLS,
        *quote_cols,
        isnotnull("write_order").alias("refreshed")
    )
