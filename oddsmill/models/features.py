"""Point-in-time training data: pregame features for each game, labelled with its final score.

To prevent data leakage, features exclude anything captured after the game's cutoff, including
corrections to earlier scores. A model is trained only on data available at prediction time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    median,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from oddsmill.functions.dates import DAY, FEED_ZONE, HOUR, local_day
from oddsmill.functions.prices import fair_home
from oddsmill.operators.frames import union_by_name
from oddsmill.operators.series import Series, next_non_null, sum_before
from oddsmill.operators.skew import salted_join
from oddsmill.plans.games import add_nicknames, parse_game_dates
from oddsmill.plans.outcomes import MATCH, final_scores
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_PROVIDER_KEY_COLS,
    get_snapshot_order_cols,
)
from oddsmill.session import materialize

FORM_DAYS = 28

_OPPOSITE_SIDE = {"home": "away", "away": "home"}
_NICKNAME_COLUMNS = ("home_nickname", "away_nickname")
_SCORE_COLUMNS = ("home_score", "away_score")


def pregame_features(
    games: DataFrame,
    odds: DataFrame,
    bet_shares: DataFrame,
    results: DataFrame,
    year: int,
    lead_seconds: int = HOUR,
) -> DataFrame:
    """Build one feature row per game with a known start time, even if it has no odds or result.

    Features are computed as of `cutoff`, `lead_seconds` before the start: the median total and home
    win probability across providers, that probability a day earlier, the latest home bet share, and
    each team's completed game count and mean margin in the `FORM_DAYS` before the game's local day.
    The labels are the final scores, based on all reports regardless of the cutoff.
    """
    starts = parse_game_dates(games, year).where(isnotnull("start_ts"))
    time_cols = {
        "game_day": local_day("start_ts"),
        "cutoff": _subtract_seconds("start_ts", lead_seconds),
    }
    starts = (
        add_nicknames(starts)
        .withColumns(time_cols)
        .select(*MATCH, "cutoff", *_NICKNAME_COLUMNS)
    )
    starts = materialize(starts, "cutoffs")
    cutoffs = starts.select(*GAME_KEY_COLS, "cutoff")

    features = starts.join(final_scores(results), list(MATCH), "left")
    for feature_group in (
        _market_features(odds, cutoffs),
        _bet_share_features(bet_shares, cutoffs),
        _form_features(_form_deltas(games, results, lead_seconds), starts),
    ):
        features = features.join(feature_group, list(GAME_KEY_COLS), "left")
    return features.fillna(0, ["providers", "home_played", "away_played"]).select(
        *("sport", "game_id", "game_day", "cutoff"),
        *(
            "providers",
            "median_total",
            "median_fair_home",
            "earlier_fair_home",
            "home_bet_share",
        ),
        *("home_played", "home_margin", "away_played", "away_margin", *_SCORE_COLUMNS),
    )


def _subtract_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) - seconds * 1_000_000)


def _market_features(odds: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Aggregate each provider's latest quotes as of the cutoff and a day earlier, in one pass."""

    def latest_quote(as_of: Column) -> Column:
        sort_key = when(
            col("updated_at") <= as_of, struct(*get_snapshot_order_cols(odds))
        )
        return max_by(struct("over_under", fair_home().alias("fair_home")), sort_key)

    at_cutoff = latest_quote(col("cutoff"))
    day_before = latest_quote(_subtract_seconds("cutoff", DAY))
    return (
        salted_join(
            odds.where(isnotnull("provider")),
            cutoffs,
            GAME_KEY_COLS,
            salt="id",
            like=odds,
        )
        .where(col("updated_at") <= col("cutoff"))
        .groupBy(*GAME_PROVIDER_KEY_COLS)
        .agg(at_cutoff.alias("now"), day_before.alias("day_before"))
        .groupBy(*GAME_KEY_COLS)
        .agg(
            count("*").cast("int").alias("providers"),
            median("now.over_under").alias("median_total"),
            median("now.fair_home").alias("median_fair_home"),
            median("day_before.fair_home").alias("earlier_fair_home"),
        )
    )


def _bet_share_features(bet_shares: DataFrame, cutoffs: DataFrame) -> DataFrame:
    valid_shares = bet_shares.where(col("home_bet_share").between(0, 1))
    return (
        salted_join(valid_shares, cutoffs, GAME_KEY_COLS, salt="id", like=bet_shares)
        .where(col("fetched_at") <= col("cutoff"))
        .groupBy(*GAME_KEY_COLS)
        .agg(
            max_by("home_bet_share", struct("fetched_at", "id")).alias("home_bet_share")
        )
    )


def _form_deltas(games: DataFrame, results: DataFrame, lead_seconds: int) -> DataFrame:
    """Compute deltas to each team's recent game count and total margin, effective from `cutoff`.

    A score report is valid from its capture until the next report for the same match, and only for
    games in the `FORM_DAYS` after that match. Both bounds apply to a game's cutoff, so each report
    becomes one positive and one negative delta. This avoids a range join between reports and games.
    """

    def earliest_cutoff(offset_days: int) -> Column:
        midnight = timestamp_seconds(
            (unix_date("game_day").cast("long") + offset_days) * DAY
        )
        return _subtract_seconds(to_utc_timestamp(midnight, FEED_ZONE), lead_seconds)

    def build_delta(side: str, timestamp_col: str, sign: int) -> Column:
        margin = col(f"{side}_score").cast("long") - col(
            f"{_OPPOSITE_SIDE[side]}_score"
        )
        return struct(
            col(f"{side}_nickname").alias("nickname"),
            col(timestamp_col).alias("cutoff"),
            lit(sign).alias("more_played"),
            (sign * margin).alias("more_margin"),
        )

    dated_results = results.where(isnotnull("game_day")).select(
        *MATCH, "fetched_at", "id", *_SCORE_COLUMNS
    )
    reports = Series.of(
        dated_results.distinct(), MATCH, ("fetched_at", "id"), like=results
    )
    reports = reports.scan(outdated_at=next_non_null(col("fetched_at"))).rows
    deltas = [
        build_delta(side, *bound)
        for side in _OPPOSITE_SIDE
        for bound in (("since", 1), ("until", -1))
    ]
    valid_reports = (
        reports.where((col("home_score") >= 0) & (col("away_score") >= 0))
        .withColumn("since", greatest("fetched_at", earliest_cutoff(1)))
        .withColumn("until", least("outdated_at", earliest_cutoff(FORM_DAYS + 1)))
        .where(col("since") < col("until"))
    )
    teams = add_nicknames(games).select(*GAME_KEY_COLS, *_NICKNAME_COLUMNS)
    return (
        salted_join(valid_reports, teams, GAME_KEY_COLS, salt="id", like=results)
        .select("sport", inline(array(*deltas)))
        .where(col("nickname") != "")
        .groupBy("sport", "nickname", "cutoff")
        .agg(*[F.sum(name).alias(name) for name in ("more_played", "more_margin")])
    )


def _form_features(deltas: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute each team's running totals as of each game's cutoff, including deltas at the cutoff."""
    sides = starts.unpivot(
        [*GAME_KEY_COLS, "cutoff"], list(_NICKNAME_COLUMNS), "side", "nickname"
    )
    timeline = union_by_name(deltas, sides.where(col("nickname") != ""))
    series = Series.of(
        materialize(timeline, "form"), ("nickname", "sport"), ("cutoff", "game_id")
    )
    running_totals = {
        name: sum_before(col(f"more_{name}")) for name in ("played", "margin")
    }
    metrics = {"played": col("played"), "margin": try_divide("margin", "played")}
    side_aggs = [
        F.max(when(col("side") == f"{side}_nickname", metric)).alias(f"{side}_{name}")
        for side in _OPPOSITE_SIDE
        for name, metric in metrics.items()
    ]
    return (
        series.scan(**running_totals)
        .rows.where(isnotnull("side"))
        .groupBy(*GAME_KEY_COLS)
        .agg(*side_aggs)
    )
