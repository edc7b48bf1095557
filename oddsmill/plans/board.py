"""The odds board: each game's latest lines, filtered and formatted for display.

The odds history is reduced to one row per game before it is joined to the games table, so heavily
quoted games do not skew the joins.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    date_sub,
    desc,
    explode,
    format_string,
    lead,
    lit,
    nullif,
    sequence,
    when,
)

from oddsmill.functions.dates import TBD, utc_day, format_utc_minute
from oddsmill.functions.numbers import decimal_text
from oddsmill.functions.text import contains_pattern, labels_where, nickname
from oddsmill.operators.ranking import repartition_for_ranking, last_per_key
from oddsmill.plans.games import add_game_day
from oddsmill.plans.players import filter_by_player
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_DETAIL_COLS,
    LINE_COLS,
    MLB,
    NFL,
    SPORTS,
    get_snapshot_order_cols,
)

NOT_AVAILABLE = "N/A"
DISPLAY_LINE_COLUMNS = (
    "spread",
    "total",
    "moneyline_home",
    "moneyline_away",
    "last_updated",
)

_SNAPSHOT_COLUMNS = ("id", "provider", *LINE_COLS, "updated_at")


class DateOption(StrEnum):
    """Date filter options for the board."""

    ALL_GAMES = "All Games"
    TODAY = "Today"
    TOMORROW = "Tomorrow"
    THIS_WEEK = "This Week"
    SPECIFIC_DATE = "Specific Date"


@dataclass(frozen=True)
class BoardFilters:
    """User-selected filters. `today` is passed in explicitly to keep results reproducible."""

    today: date
    date_option: DateOption = DateOption.ALL_GAMES
    chosen_date: date | None = None
    team_pattern: str | None = None
    player_pattern: str | None = None

    def shows_day(self, option: DateOption) -> Column:
        """Return the `game_day` predicate for `option`. Undated games pass only when unfiltered."""
        day = col("game_day")
        match DateOption(option):
            case DateOption.TODAY:
                return day == self.today
            case DateOption.TOMORROW:
                return day == self.today + timedelta(days=1)
            case DateOption.THIS_WEEK:
                return day.between(self.today, self.today + timedelta(days=7))
            case DateOption.SPECIFIC_DATE if self.chosen_date is not None:
                return day == self.chosen_date
        return lit(True)


def latest_odds(odds: DataFrame) -> DataFrame:
    """Return the full latest snapshot of each quoted game, across providers."""
    order_cols = get_snapshot_order_cols(odds)
    snapshots = odds.select(*GAME_KEY_COLS, *order_cols, "provider", *LINE_COLS)
    latest_df = last_per_key(
        repartition_for_ranking(snapshots, GAME_KEY_COLS), GAME_KEY_COLS, order_cols
    )
    return latest_df.select("sport", "game_id", *_SNAPSHOT_COLUMNS).withColumnRenamed(
        "updated_at", "last_updated"
    )


def quoted_games(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Return the games that have odds, with their `last_updated` timestamp."""
    last_updates = odds.groupBy(*GAME_KEY_COLS).agg(
        F.max("updated_at").alias("last_updated")
    )
    return games.join(last_updates, list(GAME_KEY_COLS))


def filter_by_date(games: DataFrame, filters: BoardFilters) -> DataFrame:
    """Add `game_day` and keep the games that match the selected date option."""
    return add_game_day(games, filters.today.year).where(
        filters.shows_day(filters.date_option)
    )


def explode_date_options(
    games: DataFrame, filters: BoardFilters, options: Iterable[DateOption] = DateOption
) -> DataFrame:
    """Add `game_day` and return one row per game and matching `date_option`."""
    matching_options = labels_where(
        {str(option): filters.shows_day(option) for option in options}
    )
    return add_game_day(games, filters.today.year).withColumn(
        "date_option", explode(matching_options)
    )


def filter_by_team(games: DataFrame, pattern: str | None) -> DataFrame:
    """Keep the games where either team name contains a match for the regex `pattern`."""
    return games.where(
        contains_pattern("home_team", pattern) | contains_pattern("away_team", pattern)
    )


def add_matchups(games: DataFrame) -> DataFrame:
    """Add a `matchup` label: nicknames for NFL; team names, pitchers and start time for MLB."""
    placeholder = lit(TBD)
    teams_and_pitchers = [
        coalesce(value, placeholder)
        for side in ("away", "home")
        for value in (f"{side}_team", nullif(f"{side}_pitcher", lit("")))
    ]
    mlb_label = format_string(
        "%s (%s) @ %s (%s) - %s",
        *teams_and_pitchers,
        coalesce("start_time", placeholder),
    )
    nfl_label = concat_ws(" @ ", nickname("away_team"), nickname("home_team"))
    return games.withColumn(
        "matchup", when(col("sport") == NFL, nfl_label).otherwise(mlb_label)
    )


def format_board_columns(board: DataFrame) -> DataFrame:
    """Format the game day, lines and update time as display strings.

    Positive moneylines get a plus sign for NFL only.
    """

    def format_moneyline(col_name: str) -> Column:
        sign = when((col("sport") == NFL) & (col(col_name) > 0), "+").otherwise("")
        return concat(sign, col(col_name).cast("string"))

    formatted_lines = {
        "spread": col("spread_details"),
        "total": decimal_text(col("over_under")),
        "moneyline_home": format_moneyline("moneyline_home"),
        "moneyline_away": format_moneyline("moneyline_away"),
    }
    return board.withColumns(
        {
            "game_date": coalesce(date_format("game_day", "MMM dd"), lit(TBD)),
            **{
                name: coalesce(text, lit(NOT_AVAILABLE))
                for name, text in formatted_lines.items()
            },
            "last_updated": format_utc_minute("last_updated"),
        }
    )


def get_board_rows(
    games: DataFrame, odds: DataFrame, filters: BoardFilters
) -> DataFrame:
    """Return the games matching `filters` with their latest snapshot, before display formatting."""
    game_details = games.select(*GAME_KEY_COLS, *GAME_DETAIL_COLS)
    filtered_games = filter_by_date(
        filter_by_team(game_details, filters.team_pattern), filters
    )
    return filtered_games.join(latest_odds(odds), list(GAME_KEY_COLS))


def _build_board(
    games: DataFrame, odds: DataFrame, filters: BoardFilters, sport: str
) -> DataFrame:
    board_df = get_board_rows(games, odds, filters).where(col("sport") == sport)
    formatted_df = format_board_columns(
        add_matchups(board_df.orderBy(desc("last_updated"), "game_id"))
    )
    return formatted_df.select("game_id", "game_date", "matchup", *DISPLAY_LINE_COLUMNS)


def nfl_board(games: DataFrame, odds: DataFrame, filters: BoardFilters) -> DataFrame:
    """Build the NFL board, most recently updated first."""
    return _build_board(games, odds, filters, NFL)


def mlb_board(games: DataFrame, odds: DataFrame, filters: BoardFilters) -> DataFrame:
    """Build the MLB board, most recently updated first, without the spread column."""
    return _build_board(games, odds, filters, MLB).drop("spread")


def view_summary(
    games: DataFrame, odds: DataFrame, player_stats: DataFrame, filters: BoardFilters
) -> DataFrame:
    """Return the game count, last update and player count (MLB only) per sport and date option."""
    filtered_games = filter_by_team(
        games.where(col("sport").isin(*SPORTS)), filters.team_pattern
    )
    board = quoted_games(filtered_games, odds)
    game_rows = explode_date_options(board, filters).select(
        "sport", "date_option", lit(True).alias("game"), "last_updated"
    )
    all_date_options = explode(lit([option.value for option in DateOption])).alias(
        "date_option"
    )
    # The global count returns a row even with no players, so every sport and option is represented.
    player_rows = (
        filter_by_player(player_stats, filters.player_pattern)
        .agg(count("*").alias("found"))
        .withColumn("sport", explode(lit(list(SPORTS))))
        .select(
            "sport",
            all_date_options,
            when(col("sport") == MLB, col("found")).alias("found"),
        )
    )
    return (
        game_rows.unionByName(player_rows, allowMissingColumns=True)
        .groupBy("sport", "date_option")
        .agg(
            count("game").alias("total_games"),
            F.max("last_updated").alias("last_updated"),
            F.max("found").alias("players"),
        )
    )


def daily_boards(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Return the board as of the end of each UTC day, from a game's first snapshot to its last.

    Days without snapshots are forward-filled. The window only processes one row per game and day.
    """
    order_cols = get_snapshot_order_cols(odds)
    dated_odds = odds.select(
        *GAME_KEY_COLS,
        utc_day("updated_at").alias("quote_day"),
        *order_cols,
        "provider",
        *LINE_COLS,
    )
    key = (*GAME_KEY_COLS, "quote_day")
    daily_closes = last_per_key(
        repartition_for_ranking(dated_odds, key), key, order_cols, that_day=count("*")
    )
    next_quote_day = lead("quote_day").over(
        Window.partitionBy(*GAME_KEY_COLS).orderBy("quote_day")
    )
    snapshot_count = when(
        col("board_day") == col("quote_day"), col("that_day")
    ).otherwise(0)
    return (
        daily_closes.withColumn(
            "stands_until", coalesce(date_sub(next_quote_day, 1), "quote_day")
        )
        .join(games.select(*GAME_KEY_COLS), list(GAME_KEY_COLS))
        .withColumn("board_day", explode(sequence("quote_day", "stands_until")))
        .select(
            "sport",
            "game_id",
            "board_day",
            *_SNAPSHOT_COLUMNS,
            snapshot_count.alias("snapshots"),
        )
    )
