"""Queries that evaluate lines, providers, teams and signals on final scores or forecast results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddsmill.functions.dates import HOUR
from oddsmill.models import features, outlook, ratings
from oddsmill.plans import outcomes
from oddsmill.queries import defaults
from oddsmill.queries.inputs import read_tables
from oddsmill.session import new_scratch_path
from oddsmill.store.table import publish

_INPUT_TABLES = ("games", "odds", "results")


def settle_closing_lines(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Grade each provider's closing spread, total and moneylines against the final score."""
    return outcomes.settle_closing_lines(
        *read_tables(spark, data_dir, *_INPUT_TABLES), year
    )


def provider_calibration(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Compare each provider's closing home win probabilities with observed home win rates."""
    return outcomes.provider_calibration(settle_closing_lines(spark, data_dir, year))


def team_records(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Return each team's record straight up and against the closing spread and total."""
    return outcomes.team_records(*read_tables(spark, data_dir, *_INPUT_TABLES), year)


def signal_backtest(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Compute the daily profit and drawdown of betting on steam moves and reverse line moves."""
    input_dfs = read_tables(spark, data_dir, "games", "odds", "bet_shares", "results")
    return outcomes.signal_backtest(*input_dfs, year)


def ratings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's result with its win probability from ratings fit on earlier weeks' odds."""
    return ratings.ratings_backtest(*read_tables(spark, data_dir, *_INPUT_TABLES))


def pregame_features(
    spark: SparkSession,
    data_dir: str,
    lead_seconds: int = HOUR,
    output: str | None = None,
    year: int = defaults.SEASON,
) -> DataFrame:
    """Write each game's features as of `lead_seconds` before its start, with its final score."""
    input_dfs = read_tables(spark, data_dir, "games", "odds", "bet_shares", "results")
    features_df = features.pregame_features(*input_dfs, year, lead_seconds)
    return publish(features_df, output or new_scratch_path(spark, "features"))


def season_outlook(
    spark: SparkSession, data_dir: str, start: date = defaults.OUTLOOK_DAY
) -> DataFrame:
    """Simulate games from `start` to get each team's expected wins and first-place probability."""
    return outlook.season_outlook(*read_tables(spark, data_dir, *_INPUT_TABLES), start)
