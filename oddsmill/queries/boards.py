"""Queries on games and the odds board."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddsmill.plans import board, games
from oddsmill.plans.board import DateOption, BoardFilters
from oddsmill.queries import defaults
from oddsmill.queries.inputs import read_table, read_tables
from oddsmill.schemas import TEAM_COLS


def nfl_board(
    spark: SparkSession,
    data_dir: str,
    today: date = defaults.TODAY,
    date_option: DateOption = DateOption.ALL_GAMES,
    chosen_date: date | None = None,
    team_pattern: str | None = None,
) -> DataFrame:
    """Return each NFL game's latest spread, total and moneylines for display, newest first."""
    filters = BoardFilters(today, date_option, chosen_date, team_pattern)
    return board.nfl_board(*read_tables(spark, data_dir, "games", "odds"), filters)


def mlb_board(
    spark: SparkSession,
    data_dir: str,
    today: date = defaults.TODAY,
    date_option: DateOption = DateOption.ALL_GAMES,
    chosen_date: date | None = None,
    team_pattern: str | None = None,
) -> DataFrame:
    """Return each MLB game's pitchers, latest total and moneylines for display, newest first."""
    filters = BoardFilters(today, date_option, chosen_date, team_pattern)
    return board.mlb_board(*read_tables(spark, data_dir, "games", "odds"), filters)


def filter_by_date(
    spark: SparkSession,
    data_dir: str,
    today: date = defaults.TODAY,
    date_option: DateOption | None = None,
    chosen_date: date | None = defaults.CHOSEN_DATE,
) -> DataFrame:
    """Filter the board's games by one date option, or by each of the five if none is given."""
    quoted_games = board.quoted_games(*read_tables(spark, data_dir, "games", "odds"))
    options = [date_option] if date_option else list(DateOption)
    filtered = board.explode_date_options(
        quoted_games, BoardFilters(today, chosen_date=chosen_date), options
    )
    return filtered.select(
        "date_option", "sport", "game_id", "game_day", "last_updated"
    )


def filter_by_team(
    spark: SparkSession, data_dir: str, pattern: str = defaults.TEAM_PATTERN
) -> DataFrame:
    """Return the board's games in which either team's name matches a pattern."""
    quoted_games = board.quoted_games(*read_tables(spark, data_dir, "games", "odds"))
    return games.add_nicknames(board.filter_by_team(quoted_games, pattern)).select(
        "sport", "game_id", *TEAM_COLS, "home_nickname", "away_nickname", "last_updated"
    )


def view_summary(
    spark: SparkSession,
    data_dir: str,
    today: date = defaults.TODAY,
    chosen_date: date | None = defaults.CHOSEN_DATE,
    team_pattern: str = defaults.TEAM_PATTERN,
    player_pattern: str = defaults.PLAYER_PATTERN,
) -> DataFrame:
    """Summarize displayed games, players and the latest update per sport and date option."""
    filters = BoardFilters(
        today, DateOption.ALL_GAMES, chosen_date, team_pattern, player_pattern
    )
    return board.view_summary(
        *read_tables(spark, data_dir, "games", "odds", "player_stats"), filters
    )


def latest_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each quoted game, across providers."""
    return board.latest_odds(read_table(spark, data_dir, "odds"))


def daily_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds board as of the end of each past day."""
    return board.daily_boards(*read_tables(spark, data_dir, "games", "odds"))


def games_with_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full odds history joined with game details."""
    return games.games_with_odds(*read_tables(spark, data_dir, "games", "odds"))


def parse_game_dates(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Parse each game's date and start timestamp from its free-form labels."""
    parsed = games.parse_game_dates(read_table(spark, data_dir, "games"), year)
    return parsed.select("sport", "game_id", "game_day", "start_ts")


def dated_game_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build date-qualified game keys and flag undated keys shared by multiple games."""
    return games.dated_game_keys(read_table(spark, data_dir, "game_updates"))


def assign_odds_to_game_days(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Assign each snapshot to a game date, disambiguating games that share a key."""
    tables = read_tables(spark, data_dir, "odds", "games", "game_updates")
    return games.assign_odds_to_game_days(*tables, year)
