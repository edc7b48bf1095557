"""Read-only queries that expose individual steps of the larger jobs for inspection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from oddsmill.functions.dates import FEED_ZONE, parse_iso_instant
from oddsmill.plans import board, games, movement
from oddsmill.queries import defaults
from oddsmill.queries.inputs import read_table, read_tables
from oddsmill.schemas import (
    BATTER_STATS_SCHEMA,
    GAME_DETAIL_COLS,
    LINE_COLS,
    MLB,
    TEAM_COLS,
)
from oddsmill.sources import (
    cleaning,
    feeds,
    leaderboard,
    schedule,
    scoreboard,
    sportsbook,
)
from oddsmill.sources.payloads import is_accepted

_GAME_KEY = ("sport", "game_id")
_RECORD_COLUMNS = ("payload_id", "pos", "fetched_at", "game_id")
_QUOTE_COLUMNS = ("provider", *LINE_COLS, "updated_at")
_LISTING_COLUMNS = (
    *_RECORD_COLUMNS,
    *GAME_DETAIL_COLS,
    "official_date",
    "start_ts",
    "status",
)


def scan_table(
    spark: SparkSession, data_dir: str, name: str = "odds", sport: str | None = MLB
) -> DataFrame:
    """Read a table, filtered to `sport` if the table has a sport column."""
    df = read_table(spark, data_dir, name).drop("write_order")
    return df.where(col("sport") == sport) if sport and "sport" in df.columns else df


def schedule_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all valid games from the captured MLB schedules."""
    return schedule.schedule_games(read_table(spark, data_dir, "payloads")).select(
        *_LISTING_COLUMNS
    )


def filter_schedule_window(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.SCHEDULE_START,
    end: date | None = None,
) -> DataFrame:
    """Return all schedule records for the MLB games in a date range, including revisions."""
    return games.filter_schedule_window(schedule_games(spark, data_dir), start, end)


def scoreboard_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all valid games from the captured NFL scoreboards."""
    games_df = scoreboard.extract_scoreboard_games(
        read_table(spark, data_dir, "payloads")
    )
    return games_df.select(
        *_RECORD_COLUMNS, "start_time", "game_date", *TEAM_COLS, "start_ts"
    )


def scoreboard_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all quotes from the captured NFL scoreboards."""
    quotes_df = scoreboard.scoreboard_odds(read_table(spark, data_dir, "payloads"))
    return quotes_df.select(*_RECORD_COLUMNS, *_QUOTE_COLUMNS)


def pair_team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sportsbook pages' team row pairs as raw text, with a `fault` for invalid pairs."""
    pages_df = sportsbook.parse_sportsbook_pages(
        read_table(spark, data_dir, "payloads")
    )
    pairs_df = sportsbook.pair_team_rows(pages_df).where(isnotnull("pair_idx"))
    value_cols = (
        "game_date",
        "start_time",
        *TEAM_COLS,
        "over_under",
        "moneyline_home",
        "moneyline_away",
    )
    return pairs_df.select(
        "payload_id", "table_idx", "pair_idx", "feed", *value_cols, "fault"
    )


def sportsbook_nfl_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all games and quotes from the captured NFL odds pages."""
    quotes_df = sportsbook.sportsbook_nfl_quotes(
        read_table(spark, data_dir, "payloads")
    )
    return quotes_df.select(
        *_RECORD_COLUMNS, "start_time", "game_date", *TEAM_COLS, *_QUOTE_COLUMNS
    )


def sportsbook_mlb_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all games and quotes from the captured MLB odds pages."""
    quotes_df = sportsbook.extract_sportsbook_mlb_quotes(
        read_table(spark, data_dir, "payloads")
    )
    return quotes_df.select(*_RECORD_COLUMNS, *GAME_DETAIL_COLS, *_QUOTE_COLUMNS)


def type_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed stats for all batter rows in the captured leaderboards."""
    stats_df = leaderboard.extract_leaderboard_rows(
        read_table(spark, data_dir, "payloads")
    )
    return stats_df.select(
        "payload_id", "pos", "player_name", *BATTER_STATS_SCHEMA.names, "last_updated"
    )


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of game records from all feeds, before deduplication."""
    records_df = feeds.extract_records(read_table(spark, data_dir, "payloads"))
    game_records_df = records_df.where(is_accepted() & isnotnull("game_id"))
    return game_records_df.select(*_RECORD_COLUMNS, "sport", "feed", *GAME_DETAIL_COLS)


def resolve_date_labels(
    spark: SparkSession, data_dir: str, zone: str = FEED_ZONE
) -> DataFrame:
    """Return each game record's date label, with TODAY and TOMORROW resolved to actual dates."""
    updates_df = read_table(spark, data_dir, "game_updates")
    labels_df = updates_df.select(
        "id", *_GAME_KEY, "fetched_at", "game_date"
    ).distinct()
    return cleaning.resolve_date_labels(
        labels_df.withColumn("as_shown", col("game_date")), zone
    )


def add_local_start(
    spark: SparkSession,
    data_dir: str,
    zone: str = FEED_ZONE,
    year: int = defaults.SEASON,
) -> DataFrame:
    """Return each game's local start date and time in the given time zone."""
    games_df = games.parse_game_dates(read_table(spark, data_dir, "games"), year)
    return cleaning.add_local_start(games_df.select(*_GAME_KEY, "start_ts"), zone)


def add_game_key(
    spark: SparkSession, data_dir: str, with_date: bool = False
) -> DataFrame:
    """Return each game record's original key and the key derived from its teams and start time."""
    updates_df = read_table(spark, data_dir, "game_updates").withColumnRenamed(
        "game_id", "given_key"
    )
    parsed_df = updates_df.withColumn("start_ts", parse_iso_instant(col("start_time")))
    clock_time = when(isnull("start_ts"), col("start_time")).otherwise(
        col("local_clock")
    )
    keyed_df = cleaning.add_game_key(
        cleaning.add_local_start(parsed_df, FEED_ZONE), clock_time, with_date
    )
    return keyed_df.select("id", *_GAME_KEY, "given_key").distinct()


def add_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's team names and nicknames."""
    return games.add_nicknames(
        read_table(spark, data_dir, "games").select(*_GAME_KEY, *TEAM_COLS)
    )


def add_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's matchup label as displayed on the boards."""
    return board.add_matchups(read_table(spark, data_dir, "games")).select(
        *_GAME_KEY, "matchup"
    )


def format_board_columns(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Format the date, latest lines and update time of NFL and MLB games for display."""
    board_df = board.get_board_rows(
        *read_tables(spark, data_dir, "games", "odds"), board.BoardFilters(today)
    )
    return board.format_board_columns(board_df).select(
        *_GAME_KEY, "game_date", *board.DISPLAY_LINE_COLUMNS
    )


def attach_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join team names to the known games that have enough snapshots to track line movement."""
    games_df, odds_df = read_tables(spark, data_dir, "games", "odds")
    return games.attach_teams(movement.games_with_history(odds_df), games_df).select(
        *_GAME_KEY, *TEAM_COLS, "snapshots"
    )
