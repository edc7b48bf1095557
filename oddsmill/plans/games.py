"""Game dates, keys, schedules and joins to the odds history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from oddsmill.functions import dates
from oddsmill.functions.text import nickname
from oddsmill.operators.frames import with_column_evaluated_once
from oddsmill.operators.ranking import last_per_key
from oddsmill.operators.skew import salted_join
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_DETAIL_COLS,
    ODDS_SCHEMA,
    PITCHER_COLS,
    TEAM_COLS,
)
from oddsmill.sources.schedule import MLB_SCHEDULE, schedule_games
from oddsmill.sources.sportsbook import MLB_SPORTSBOOK

SCHEDULE_HORIZON = timedelta(days=7)


def add_game_day(games: DataFrame, year: Column | int) -> DataFrame:
    """Add `game_day`, parsed from `game_date`. Date labels have no year, so they use `year`."""
    return with_column_evaluated_once(
        games, "game_day", dates.parse_game_day(col("game_date"), year)
    )


def parse_game_dates(
    games: DataFrame, year: int, timezone: str = dates.FEED_ZONE
) -> DataFrame:
    """Add the `game_day` date and the `start_ts` timestamp, each null if it cannot be parsed."""
    start_ts = dates.parse_start_time(col("start_time"), col("game_day"), timezone)
    return with_column_evaluated_once(add_game_day(games, year), "start_ts", start_ts)


def add_nicknames(games: DataFrame) -> DataFrame:
    """Add `home_nickname` and `away_nickname`, which are empty for a null or blank name."""
    return games.withColumns(
        {"home_nickname": nickname("home_team"), "away_nickname": nickname("away_team")}
    )


def attach_teams(per_game_df: DataFrame, games: DataFrame) -> DataFrame:
    """Join both team names onto a DataFrame with few rows per game, dropping unknown games."""
    return per_game_df.join(
        games.select(*GAME_KEY_COLS, *TEAM_COLS), list(GAME_KEY_COLS)
    )


def games_with_odds(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Join each snapshot to its game's details, dropping snapshots of unknown games."""
    game_details = games.select(*GAME_KEY_COLS, *GAME_DETAIL_COLS)
    return salted_join(odds, game_details, GAME_KEY_COLS, salt="id").select(
        *ODDS_SCHEMA.names, *GAME_DETAIL_COLS
    )


def add_odds_summary(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Add each game's `snapshots` count and `last_updated` timestamp."""
    summary = odds.groupBy(*GAME_KEY_COLS).agg(
        count("*").alias("snapshots"), F.max("updated_at").alias("last_updated")
    )
    return games.join(summary, list(GAME_KEY_COLS), "left").select(
        *games.columns, coalesce("snapshots", lit(0)).alias("snapshots"), "last_updated"
    )


def filter_schedule_window(
    schedule: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Keep games scheduled from `start` to `end` inclusive. `end` defaults to a week later."""
    return schedule.where(
        col("official_date").between(start, end or start + SCHEDULE_HORIZON)
    )


def schedule_window(
    payloads: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Return the latest listing and the listing count for each MLB game in a date range."""
    key = ("official_date", "game_id")
    listings = filter_schedule_window(schedule_games(payloads), start, end).select(
        *key, "start_time", *TEAM_COLS, *PITCHER_COLS, "status", "write_order"
    )
    return last_per_key(listings, key, ["write_order"], listings=count("*")).drop(
        "write_order"
    )


def dated_game_keys(game_updates: DataFrame) -> DataFrame:
    """Build date-qualified game keys and count the days that share each undated key.

    Games with the same teams and start time get the same `game_id` on any day, so in a long archive
    `days_sharing_key` > 1 indicates a key collision between different games.
    """
    records = game_updates.select(
        "id", *GAME_KEY_COLS, "game_date", "fetched_at"
    ).distinct()
    daily_counts = (
        add_game_day(records, F.year(dates.utc_day("fetched_at")))
        .groupBy(*GAME_KEY_COLS, "game_day")
        .agg(count("*").alias("records"), F.max("fetched_at").alias("last_fetched"))
    )
    return daily_counts.select(
        "sport",
        dates.dated_game_key("game_id", col("game_day")).alias("dated_key"),
        "game_id",
        "game_day",
        "records",
        "last_fetched",
        count("game_day")
        .over(Window.partitionBy(*GAME_KEY_COLS))
        .alias("days_sharing_key"),
    )


def assign_odds_to_game_days(
    odds: DataFrame, games: DataFrame, game_updates: DataFrame, year: int
) -> DataFrame:
    """Assign each snapshot its key's earliest known game day on or after the quote day.

    Each key's days are collected into one sorted array, bounded by the number of calendar days, so
    the join does not fan out.
    """
    date_labels = games.select(*GAME_KEY_COLS, "game_date").union(
        game_updates.select(*GAME_KEY_COLS, "game_date")
    )
    known_days = (
        add_game_day(date_labels, year)
        .groupBy(*GAME_KEY_COLS)
        .agg(sort_array(collect_set("game_day")).alias("known_days"))
    )
    quotes = odds.select(
        "id", *GAME_KEY_COLS, dates.local_day("updated_at").alias("quote_day")
    )
    upcoming_days = F.filter("known_days", lambda day: day >= col("quote_day"))
    return salted_join(quotes, known_days, GAME_KEY_COLS, salt="id", how="left").select(
        "id", "sport", "game_id", "quote_day", get(upcoming_days, 0).alias("game_day")
    )


def mlb_feed_matching(game_updates: DataFrame, year: int) -> DataFrame:
    """Reconcile the keys that the schedule and sportsbook feeds assigned to each MLB game.

    Keys must match exactly. If they differ, the schedule row is never joined to any odds.
    """
    matchup_cols = ("game_day", "away_nickname", "home_nickname")
    feeds = {"schedule_keys": MLB_SCHEDULE.name, "sportsbook_keys": MLB_SPORTSBOOK.name}
    records = game_updates.where(col("feed").isin(*feeds.values()))
    keys_per_feed = [
        sort_array(collect_set(when(col("feed") == feed, col("game_id")))).alias(name)
        for name, feed in feeds.items()
    ]
    status = (
        when(size("sportsbook_keys") == 0, "schedule_only")
        .when(size("schedule_keys") == 0, "sportsbook_only")
        .when(arrays_overlap("schedule_keys", "sportsbook_keys"), "matched")
        .otherwise("key_mismatch")
    )
    return (
        add_nicknames(add_game_day(records, year))
        .where(isnotnull("game_day"))
        .where((col("away_nickname") != "") & (col("home_nickname") != ""))
        .groupBy(*matchup_cols)
        .agg(*keys_per_feed)
        .withColumn("status", status)
    )
