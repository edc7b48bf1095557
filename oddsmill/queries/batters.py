"""Queries on batter statistics."""

from pyspark.sql import DataFrame, SparkSession

from oddsmill.models import batters
from oddsmill.plans import players
from oddsmill.queries import defaults
from oddsmill.queries.inputs import read_table

_SUMMARY_COLUMNS = (
    "games_played",
    "plate_appearances",
    "home_runs",
    "rbi",
    "stolen_bases",
    "walk_rate",
    "strikeout_rate",
    "batting_avg",
    "obp",
    "slg",
)


def _read_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_stats")


def player_stats_listing(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Return batter statistics for display, newest first."""
    return players.player_stats_listing(_read_player_stats(spark, data_dir), pattern)


def filter_by_player(
    spark: SparkSession, data_dir: str, pattern: str = defaults.PLAYER_PATTERN
) -> DataFrame:
    """Return the batter rows whose player name matches a pattern."""
    return players.filter_by_player(_read_player_stats(spark, data_dir), pattern)


def top_players(
    spark: SparkSession, data_dir: str, by: str = "games_played", count: int = 10
) -> DataFrame:
    """Return the top batter seasons by a given statistic, games played by default."""
    output_cols = dict.fromkeys(
        ("place", "player_name", by, *_SUMMARY_COLUMNS, "last_updated")
    )
    return players.top_players(_read_player_stats(spark, data_dir), by, count).select(
        *output_cols
    )


def season_leaders(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each season's leading batters in the main counting and rate statistics."""
    return players.season_leaders(_read_player_stats(spark, data_dir), places)


def player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's season percentiles for contact quality and plate discipline."""
    return players.player_percentiles(_read_player_stats(spark, data_dir))


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's career totals and weighted averages."""
    return players.player_career_totals(_read_player_stats(spark, data_dir))


def player_season_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's season-over-season changes and a measure of prior-season luck."""
    return players.player_season_changes(_read_player_stats(spark, data_dir))


def player_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's form over the last week or more from snapshots of season totals."""
    updates = read_table(spark, data_dir, "stat_updates")
    return players.player_recent_form(_read_player_stats(spark, data_dir), updates)


def measure_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each metric's year-to-year stability and how well it predicts next-season output."""
    return players.measure_stability(_read_player_stats(spark, data_dir))


def similar_batters(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each batter season's nearest neighbours among other players."""
    return batters.similar_batters(_read_player_stats(spark, data_dir), count)


def batter_archetypes(spark: SparkSession, data_dir: str, styles: int = 5) -> DataFrame:
    """Cluster batter seasons by hitting style."""
    return batters.batter_archetypes(_read_player_stats(spark, data_dir), styles)


def xwoba_model(
    spark: SparkSession, data_dir: str, season: int = defaults.SEASON
) -> DataFrame:
    """Model expected production from contact and discipline, to impute or validate xwOBA."""
    return batters.xwoba_model(_read_player_stats(spark, data_dir), season)


def woba_projection(
    spark: SparkSession, data_dir: str, season: int = defaults.SEASON
) -> DataFrame:
    """Project each batter's wOBA for a season from prior seasons."""
    return batters.woba_projection(_read_player_stats(spark, data_dir), season)
