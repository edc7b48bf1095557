"""Detect reverse line movement and anomalies in each game's price history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log,
    max_by,
    median,
    min_by,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from oddsmill.functions.dates import HOUR, period_index
from oddsmill.functions.prices import fair_home, has_valid_prices, logit
from oddsmill.operators.series import Series, sum_before
from oddsmill.operators.skew import salted_join
from oddsmill.operators.timeline import as_of_join
from oddsmill.plans.games import attach_teams, parse_game_dates
from oddsmill.plans.providers import get_directional_moves
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_PROVIDER_KEY_COLS,
    TEAM_COLS,
    get_snapshot_order_cols,
)
from oddsmill.session import materialize

# A side's bet share, or opening win probability, must exceed this for it to be the public side.
MAJORITY_THRESHOLD = 0.52

# Games are comparable if their opening log odds fall in the same band of this width.
_OPENING_BAND_WIDTH = 0.5
_MAX_BAND = 2


def filter_reverse_moves(moves: DataFrame, bet_shares: DataFrame) -> DataFrame:
    """Filter `get_directional_moves` output to moves toward the side with fewer bets at the time.

    The game's latest bet share as of the move is added as `home_bet_share`. Shares that are null or
    outside [0, 1] are ignored. A move is not flagged if there is no share or the split is even.
    """
    valid_shares = bet_shares.where(_is_valid_bet_share()).select(
        *GAME_KEY_COLS, col("fetched_at").alias("updated_at"), "id", "home_bet_share"
    )
    home_share = col("before.home_bet_share")
    minority_side = when(home_share > 0.5, "away").when(home_share < 0.5, "home")
    joined = as_of_join(moves, valid_shares, GAME_KEY_COLS, "updated_at", tiebreak="id")
    return joined.where(col("toward") == minority_side).select(
        *moves.columns, home_share
    )


def _is_valid_bet_share() -> Column:
    return col("home_bet_share").between(0, 1)


def reverse_line_movement(
    games: DataFrame, odds: DataFrame, bet_shares: DataFrame
) -> DataFrame:
    """Return each move in a provider's home price against the side with most bets at the time.

    Bookmakers who move against the public are usually following larger, better informed bets.
    Games missing from `games` are included with null teams.
    """
    moves = materialize(get_directional_moves(odds).drop("price"), "moves")
    flagged = filter_reverse_moves(moves, bet_shares)
    teams = games.select(*GAME_KEY_COLS, *TEAM_COLS)
    return salted_join(
        flagged, teams, GAME_KEY_COLS, salt="id", how="left", like=moves
    ).select(
        *("id", "sport", "game_id", *TEAM_COLS, "provider", "updated_at"),
        *("toward", "move_cents", "home_bet_share"),
    )


def drift_against_crowd(
    games: DataFrame,
    odds: DataFrame,
    year: int,
    bet_shares: DataFrame | None = None,
    min_drift: float = 0.03,
) -> DataFrame:
    """Return games in which the public side's win probability fell.

    The public side is the one with most bets in the game's last pregame bet share. Without a bet
    share, it falls back to the opening favourite. `basis` records which was used.

    A game is flagged if that side's probability fell by a median of at least `min_drift` between
    each provider's opening and closing pregame prices, and it fell at a majority of providers.
    """
    start_times = parse_game_dates(games, year).select(*GAME_KEY_COLS, "start_ts")
    valid_odds = odds.where(isnotnull("provider") & has_valid_prices())
    sort_key = struct(*get_snapshot_order_cols(odds))
    home_drift = col("closing") - col("opening")
    markets = (
        salted_join(valid_odds, start_times, GAME_KEY_COLS, salt="id", like=odds)
        .where(col("updated_at") <= coalesce("start_ts", "updated_at"))
        .withColumn("chance", fair_home())
        .groupBy(*GAME_PROVIDER_KEY_COLS)
        .agg(
            min_by("chance", sort_key).alias("opening"),
            max_by("chance", sort_key).alias("closing"),
        )
        .groupBy(*GAME_KEY_COLS)
        .agg(
            median("opening").alias("home_opening"),
            median(home_drift).alias("home_drift"),
            count("*").alias("providers"),
            count_if(home_drift < 0).alias("against_home"),
            count_if(home_drift > 0).alias("against_away"),
        )
    )
    if bet_shares is None:
        markets = markets.withColumn("home_bet_share", lit(None).cast("double"))
    else:
        latest_shares = (
            salted_join(
                bet_shares.where(_is_valid_bet_share()),
                start_times,
                GAME_KEY_COLS,
                salt="id",
            )
            .where(col("fetched_at") <= coalesce("start_ts", "fetched_at"))
            .groupBy(*GAME_KEY_COLS)
            .agg(
                max_by("home_bet_share", struct("fetched_at", "id")).alias(
                    "home_bet_share"
                )
            )
        )
        markets = markets.join(latest_shares, list(GAME_KEY_COLS), "left")

    home_support = coalesce("home_bet_share", "home_opening")
    public_sign = signum(home_support - 0.5)
    is_share_missing = isnull("home_bet_share")
    providers_against = when(public_sign > 0, col("against_home")).otherwise(
        col("against_away")
    )
    return (
        attach_teams(markets, games)
        .where(greatest(home_support, 1 - home_support) > MAJORITY_THRESHOLD)
        .select(
            "sport",
            "game_id",
            *TEAM_COLS,
            when(public_sign > 0, "home").otherwise("away").alias("public_side"),
            when(is_share_missing, "opening_favourite")
            .otherwise("bet_shares")
            .alias("basis"),
            (0.5 + public_sign * (col("home_opening") - 0.5)).alias("opening_chance"),
            (public_sign * col("home_drift")).alias("drift"),
            "providers",
            providers_against.alias("providers_against"),
        )
        .where(col("drift") <= -min_drift)
        .where(2 * col("providers_against") > col("providers"))
    )


def _path_features(odds: DataFrame) -> DataFrame:
    """Compute per-game features of home log odds, aggregated hourly before windowing."""
    log_odds = logit(fair_home())
    delta = col("level") - lag("level").over(
        Window.partitionBy(*GAME_KEY_COLS).orderBy("hour")
    )
    return (
        odds.where(has_valid_prices())
        .select(
            *GAME_KEY_COLS,
            period_index("updated_at", HOUR).alias("hour"),
            log_odds.alias("level"),
        )
        .groupBy(*GAME_KEY_COLS, "hour")
        .agg(avg("level").alias("level"), stddev_pop("level").alias("scatter"))
        .withColumn("step", delta)
        .groupBy(*GAME_KEY_COLS)
        .agg(
            count("*").alias("hours_quoted"),
            min_by("level", "hour").alias("opening"),
            F.abs(F.sum("step")).alias("net_drift"),
            (F.max("level") - F.min("level")).alias("swing"),
            avg(F.abs("step")).alias("volatility"),
            F.max(F.abs("step")).alias("largest_jump"),
            avg("scatter").alias("disagreement"),
        )
        .where(col("hours_quoted") > 1)
    )


def _z_score(feature: str) -> Column:
    return zeroifnull(
        try_divide(col(feature) - col(f"mean.{feature}"), f"spread.{feature}")
    )


def unusual_line_paths(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Rank each sport's games by how anomalous their price history is within their cohort.

    A cohort is the games of one sport with similar opening odds and history length. `score` is the
    root mean square of five features' z-scores within the cohort, and `main_trait` is the feature
    with the largest absolute z-score. A game needs prices in at least two distinct hours.
    """
    features = ("net_drift", "swing", "volatility", "largest_jump", "disagreement")
    bands = {
        "opening_band": least(
            floor(F.abs("opening") / _OPENING_BAND_WIDTH), lit(_MAX_BAND)
        ),
        "length_band": least(floor(log(4.0, "hours_quoted")), lit(_MAX_BAND)),
    }
    cohort_cols = ["sport", *bands]
    game_features = materialize(
        attach_teams(_path_features(odds), games).withColumns(bands), "paths"
    )
    cohort_stats = game_features.groupBy(*cohort_cols).agg(
        count("*").alias("peers"),
        struct(*[avg(feature).alias(feature) for feature in features]).alias("mean"),
        struct(*[stddev_pop(feature).alias(feature) for feature in features]).alias(
            "spread"
        ),
    )
    squared_z = {feature: _z_score(feature) ** 2 for feature in features}
    top_feature = greatest(
        *[struct(squared_z[f], lit(f).alias("trait")) for f in features]
    )
    output_cols = (
        "game_id",
        *TEAM_COLS,
        "score",
        "main_trait",
        "peers",
        "hours_quoted",
        *features,
    )
    scored = (
        salted_join(game_features, cohort_stats, cohort_cols, salt="game_id")
        .withColumn("score", sqrt(sum(squared_z.values()) / len(features)))
        .withColumn("main_trait", top_feature["trait"])
        .select("sport", *output_cols, (-col("score")).alias("usualness"))
    )
    ranking = Series.of(
        materialize(scored, "path-scores"), ["sport"], ["usualness", "game_id"]
    )
    rank = (zeroifnull("ahead") + 1).alias("place")
    return ranking.scan(ahead=sum_before(lit(1))).rows.select(
        "sport", rank, *output_cols
    )
