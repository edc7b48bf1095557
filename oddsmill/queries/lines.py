"""Line movement queries."""

from pyspark.sql import DataFrame, SparkSession

from oddsmill.plans import history, movement, pitchers, providers, signals
from oddsmill.queries import defaults
from oddsmill.queries.inputs import read_table, read_tables
from oddsmill.session import new_scratch_path
from oddsmill.store.table import publish


def line_movement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values of the lines that moved between each game's last two snapshots."""
    return movement.line_movement_details(
        *read_tables(spark, data_dir, "games", "odds")
    )


def line_movements_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose last two snapshots from a provider differ, with all old and new lines."""
    return movement.line_movements(
        *read_tables(spark, data_dir, "games", "odds"), by_provider=True
    )


def line_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose last two snapshots differ, regardless of provider, with all lines."""
    return movement.line_movements(*read_tables(spark, data_dir, "games", "odds"))


def line_movement_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values of lines that moved between each provider's last two snapshots."""
    games_df, odds_df = read_tables(spark, data_dir, "games", "odds")
    return movement.line_movement_details(games_df, odds_df, by_provider=True)


def games_with_history(
    spark: SparkSession, data_dir: str, min_snapshots: int = 2
) -> DataFrame:
    """Return games with enough snapshots to track line movement."""
    return movement.games_with_history(
        read_table(spark, data_dir, "odds"), min_snapshots
    )


def last_snapshots(
    spark: SparkSession, data_dir: str, count: int = 2, by_provider: bool = False
) -> DataFrame:
    """Return the latest `count` snapshots of each game, ranked by recency."""
    return movement.last_snapshots(
        read_table(spark, data_dir, "odds"), count, by_provider
    )


def line_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of line changes per game and provider."""
    return history.line_change_history(read_table(spark, data_dir, "odds"))


def line_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of the intervals during which each provider's lines were unchanged."""
    intervals_df = history.line_intervals(read_table(spark, data_dir, "odds"))
    return publish(intervals_df, output or new_scratch_path(spark, "line-intervals"))


def opening_closing_lines(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Return each provider's opening lines and closing lines (the last before the game starts)."""
    return history.opening_closing_lines(
        *read_tables(spark, data_dir, "games", "odds"), year
    )


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily open, high, low and close (OHLC) of each provider's home moneyline."""
    return history.daily_price_bars(read_table(spark, data_dir, "odds"))


def biggest_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top games per sport and day by largest home price move at a single provider."""
    return history.biggest_movers(*read_tables(spark, data_dir, "games", "odds"), count)


def line_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the points where a provider's home price reversed direction."""
    return history.line_reversals(read_table(spark, data_dir, "odds"))


def steam_moves(
    spark: SparkSession, data_dir: str, min_providers: int = 3
) -> DataFrame:
    """Detect moves that several providers made in the same direction within ten minutes."""
    return providers.steam_moves(
        read_table(spark, data_dir, "odds"), min_providers=min_providers
    )


def pitcher_changes(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Detect changes of probable starting pitcher between consecutive game records."""
    return pitchers.pitcher_changes(read_table(spark, data_dir, "game_updates"), year)


def pitcher_change_impact(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Measure the shift in each provider's home price and total around a pitcher change."""
    input_dfs = read_tables(spark, data_dir, "game_updates", "odds")
    return pitchers.pitcher_change_impact(*input_dfs, year)


def reverse_line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price moves against the side that most bettors backed at the time."""
    input_dfs = read_tables(spark, data_dir, "games", "odds", "bet_shares")
    return signals.reverse_line_movement(*input_dfs)


def drift_against_crowd(
    spark: SparkSession,
    data_dir: str,
    year: int = defaults.SEASON,
    no_bet_shares: bool = False,
) -> DataFrame:
    """Find games whose overall market drifted against the public side from open to close.

    If a game has no bet share data, or `no_bet_shares` is set, bettors are assumed to back the
    opening favourite.
    """
    bet_shares_df = None if no_bet_shares else read_table(spark, data_dir, "bet_shares")
    return signals.drift_against_crowd(
        *read_tables(spark, data_dir, "games", "odds"), year, bet_shares_df
    )


def unusual_line_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by how anomalous their price history is relative to comparable games."""
    return signals.unusual_line_paths(*read_tables(spark, data_dir, "games", "odds"))
