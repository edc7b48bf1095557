"""Price, provider and team queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from oddsmill.models import prices, ratings
from oddsmill.plans import market, opportunities, providers, teams
from oddsmill.queries import defaults
from oddsmill.queries.inputs import read_table, read_tables


def implied_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert moneylines to implied win probabilities, with and without the bookmaker's margin."""
    return market.implied_probabilities(read_table(spark, data_dir, "odds"))


def power_fair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fair probabilities by the power method, which removes more margin from long shots."""
    return market.power_fair_prices(read_table(spark, data_dir, "odds"))


def spread_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both spread formats into numeric point spreads that are comparable across providers."""
    spreads_df = read_table(spark, data_dir, "odds").where(isnotnull("spread_details"))
    return market.add_spread_points(spreads_df).select(
        "id", "notation", "points", "away_handicap"
    )


def consensus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's current consensus total, home win probability and provider dispersion."""
    return market.consensus_lines(read_table(spark, data_dir, "odds"))


def best_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider with the best current price on each side of each game."""
    return market.best_prices(*read_tables(spark, data_dir, "games", "odds"))


def arbitrage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every time when backing both sides at the best available prices guaranteed a profit."""
    return providers.arbitrage_history(read_table(spark, data_dir, "odds"))


def total_middles(spark: SparkSession, data_dir: str, min_scores: int = 1) -> DataFrame:
    """Find games where providers' totals differ enough for both the over and the under to win."""
    return opportunities.total_middles(read_table(spark, data_dir, "odds"), min_scores)


def stale_quotes(
    spark: SparkSession, data_dir: str, min_gap: float = 0.03
) -> DataFrame:
    """Find prices that a provider left unchanged for hours while other providers diverged."""
    return opportunities.stale_quotes(read_table(spark, data_dir, "odds"), min_gap)


def key_number_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NFL spreads that moved onto, off or through 3 or 7, the most common winning margins."""
    return opportunities.key_number_moves(read_table(spark, data_dir, "odds"))


def provider_sharpness(
    spark: SparkSession, data_dir: str, year: int = defaults.SEASON
) -> DataFrame:
    """Compare each provider's opening and closing prices with other providers' closing prices."""
    return opportunities.provider_sharpness(
        *read_tables(spark, data_dir, "games", "odds"), year
    )


def provider_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's weekly moneyline margin."""
    return providers.provider_margins(read_table(spark, data_dir, "odds"))


def provider_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between concurrent home prices for each pair of providers."""
    return providers.provider_price_gaps(read_table(spark, data_dir, "odds"))


def provider_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which providers lead price moves and how long the others lag."""
    return providers.provider_lead_lag(read_table(spark, data_dir, "odds"))


def team_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each team is favoured and how many wins its prices imply."""
    return teams.team_market_summary(*read_tables(spark, data_dir, "games", "odds"))


def connected_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of teams linked by games, within which ratings are comparable."""
    return teams.connected_teams(read_table(spark, data_dir, "games"))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit team ratings and home advantage to the latest prices."""
    return ratings.team_ratings(*read_tables(spark, data_dir, "games", "odds"))


def next_move_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Predict the direction of a provider's next home price move."""
    return prices.next_move_model(read_table(spark, data_dir, "odds"), cutoff)


def closing_price_model(
    spark: SparkSession,
    data_dir: str,
    year: int = defaults.SEASON,
    cutoff: datetime = defaults.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict a game's closing home win probability from its opening price."""
    return prices.closing_price_model(
        *read_tables(spark, data_dir, "games", "odds"), year, cutoff
    )


def win_chance_from_spread(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Model home win probability from the NFL spread, to price quotes that have no moneylines."""
    return prices.win_chance_from_spread(read_table(spark, data_dir, "odds"), cutoff)
