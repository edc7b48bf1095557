"""Queries on data quality and volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from oddsmill.plans import games, monitoring, quality, sketches
from oddsmill.queries import defaults
from oddsmill.queries.inputs import read_table, read_tables
from oddsmill.session import new_scratch_path
from oddsmill.store.table import publish


def validate_odds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid snapshots to separate tables, and return the rule violations."""
    checked = quality.check_odds(*read_tables(spark, data_dir, "games", "odds"))
    invalid = quality.write_with_quarantine(
        checked, output or new_scratch_path(spark, "checked-odds")
    ).quarantine
    return invalid.select(
        "id", explode("reasons").alias("rule_name"), "sport", "game_id"
    )


def validate_player_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write inconsistent batter rows to a quarantine table, and return the rule violations."""
    checked = quality.check_player_stats(read_table(spark, data_dir, "player_stats"))
    invalid = quality.quarantine(
        checked, output or new_scratch_path(spark, "faulty-batters")
    )
    return invalid.select(
        "id", explode("reasons").alias("rule_name"), "player_name", "season"
    )


def odds_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report games without quotes, orphaned quotes, and the staleness of the rest."""
    return quality.odds_coverage(*read_tables(spark, data_dir, "games", "odds"))


def total_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals that are outliers among neighbouring snapshots, usually from scraping errors."""
    return quality.total_spikes(read_table(spark, data_dir, "odds"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in which a feed delivered no payloads."""
    return monitoring.feed_gaps(read_table(spark, data_dir, "payloads"))


def mlb_feed_matching(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Reconcile games across the two MLB feeds: same key, different keys, or in only one feed."""
    return games.mlb_feed_matching(read_table(spark, data_dir, "game_updates"), year)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types of the JSON feeds to detect schema drift."""
    return monitoring.payload_field_profile(read_table(spark, data_dir, "payloads"))


def quote_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quote volume and completeness by sport, provider and day, with subtotals."""
    return monitoring.quote_activity_rollup(read_table(spark, data_dir, "odds"))


def approx_games_quoted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily HLL sketches, and estimate each provider's distinct games per day and week."""
    daily = sketches.daily_game_sketches(read_table(spark, data_dir, "odds"))
    return sketches.games_quoted_by_day(
        publish(daily, output or new_scratch_path(spark, "sketches"))
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of totals and moneylines per sport and week."""
    return sketches.line_quantiles(read_table(spark, data_dir, "odds"))


def approx_busiest_games(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top games of each sport by snapshot count."""
    top_games = sketches.busiest_games(read_table(spark, data_dir, "odds"), count)
    return top_games.withColumnRenamed("snapshots", "estimated_snapshots")
