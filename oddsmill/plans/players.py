"""Batter statistics: listings, leaders, careers and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    covar_pop,
    desc,
    desc_nulls_last,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from oddsmill.functions.dates import DAY, seconds_between, utc_day
from oddsmill.functions.text import contains_pattern
from oddsmill.operators.ranking import last_per_key, top_per_key
from oddsmill.operators.series import Series, sum_before
from oddsmill.operators.skew import salted_join
from oddsmill.schemas import (
    BATTER_METRIC_COLS,
    STATS_ORDER_COLS,
    PLAYER_SEASON_KEY_COLS,
    PLAYER_STATS_SCHEMA,
)
from oddsmill.session import materialize

# Qualifying for a rate stat title takes 3.1 plate appearances per game over a 162-game season.
QUALIFYING_PLATE_APPEARANCES = 502
COUNTING_STATS = ("home_runs", "rbi", "stolen_bases")
RATE_STATS = ("batting_avg", "obp", "slg", "woba", "xwoba")

HIGHER_IS_BETTER = ("xwoba", "barrel_pct", "hard_hit_pct", "ev50", "walk_rate")
LOWER_IS_BETTER = ("strikeout_rate", "whiff_pct")

_RANKING_KEY = ("season", "measure")
_METRIC_VALUE_KEY = (*_RANKING_KEY, "figure")


def filter_by_player(player_stats: DataFrame, pattern: str | None) -> DataFrame:
    """Return the rows whose player name contains a match of the regular expression."""
    return player_stats.where(contains_pattern("player_name", pattern))


def player_stats_listing(
    player_stats: DataFrame, pattern: str | None = None
) -> DataFrame:
    """List all stats, newest first, with `last_updated` formatted as a UTC date."""
    return (
        filter_by_player(player_stats.select(PLAYER_STATS_SCHEMA.names), pattern)
        .orderBy(*map(desc, STATS_ORDER_COLS))
        .withColumn("last_updated", utc_day("last_updated").cast("string"))
    )


def top_players(
    player_stats: DataFrame, by: str = "games_played", count: int = 10
) -> DataFrame:
    """Return the top `count` batter seasons by column `by`, with their position in `place`."""
    sort_cols = (desc_nulls_last(by), "player_name", asc_nulls_last("season"), "id")
    top_rows = player_stats.orderBy(*sort_cols).limit(count)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def batter_seasons(player_stats: DataFrame, *metric_cols: str) -> DataFrame:
    """Return the latest `metric_cols` per player and season, dropping rows without a season."""
    rows = player_stats.where(isnotnull("season"))
    snapshots = rows.select(*PLAYER_SEASON_KEY_COLS, *STATS_ORDER_COLS, *metric_cols)
    return last_per_key(snapshots, PLAYER_SEASON_KEY_COLS, STATS_ORDER_COLS).drop(
        *STATS_ORDER_COLS
    )


def pair_consecutive_seasons(seasons: DataFrame) -> DataFrame:
    """Add the player's season from the previous year as `earlier`, dropping rows without one.

    Window partitions hold one row per season of a player's career.
    """
    career_window = Window.partitionBy("player_name").orderBy("season")
    previous_season = lag(struct(*seasons.drop("player_name").columns)).over(
        career_window
    )
    return seasons.withColumn("earlier", previous_season).where(
        col("earlier.season") + 1 == col("season")
    )


def _unpivot_metrics(seasons: DataFrame, metric_cols: tuple[str, ...]) -> DataFrame:
    """Unpivot to one row per player, season and `measure`, dropping null `figure` values."""
    materialized = materialize(
        seasons.select(*PLAYER_SEASON_KEY_COLS, *metric_cols), "batter-seasons"
    )
    return materialized.unpivot(
        list(PLAYER_SEASON_KEY_COLS), list(metric_cols), "measure", "figure"
    ).dropna()


def _count_batters_by_value(metric_values: DataFrame) -> DataFrame:
    """Count the `batters` per distinct metric value, so that ties are ranked as one row."""
    return metric_values.groupBy(*_METRIC_VALUE_KEY).agg(F.count("*").alias("batters"))


def season_leaders(player_stats: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each season's leaders in the main counting and rate stats. Ties share a rank."""
    metric_cols = (*COUNTING_STATS, *RATE_STATS)
    is_qualified = col("plate_appearances") >= QUALIFYING_PLATE_APPEARANCES
    seasons = batter_seasons(player_stats, "plate_appearances", *metric_cols)
    qualified = seasons.withColumns(
        {name: when(is_qualified, col(name)) for name in RATE_STATS}
    )
    metric_values = _unpivot_metrics(qualified, metric_cols)

    rank_window = Window.partitionBy(*_RANKING_KEY).orderBy(desc("figure"))
    batters_ahead = F.sum("batters").over(rank_window) - col("batters")
    top_values = (
        top_per_key(
            _count_batters_by_value(metric_values),
            _RANKING_KEY,
            [desc("figure")],
            top_n,
        )
        .withColumn("place", batters_ahead + 1)
        .where(col("place") <= top_n)
    )
    return salted_join(
        metric_values,
        materialize(top_values, "leading"),
        _METRIC_VALUE_KEY,
        "player_name",
    ).select(*_RANKING_KEY, "player_name", "figure", col("place").cast("int"))


def player_percentiles(player_stats: DataFrame) -> DataFrame:
    """Compute the percentage of the season's other batters that each batter beats, per metric.

    Only distinct values are ranked, in slices, so no single task sorts a whole season.
    """
    metric_cols = (*HIGHER_IS_BETTER, *LOWER_IS_BETTER)
    metric_values = _unpivot_metrics(
        batter_seasons(player_stats, *metric_cols), metric_cols
    )
    sign = when(col("measure").isin(*LOWER_IS_BETTER), -1).otherwise(1)
    value_counts = materialize(
        _count_batters_by_value(metric_values).withColumn(
            "merit", sign * col("figure")
        ),
        "levels",
    )

    peer_counts = value_counts.groupBy(*_RANKING_KEY).agg(
        (F.sum("batters") - 1).alias("rivals")
    )
    ranked = (
        Series.of(value_counts, _RANKING_KEY, ["merit"])
        .scan(worse=sum_before(col("batters")))
        .rows
    )
    percentile = zeroifnull(try_divide(100 * col("worse"), "rivals"))
    percentile_lookup = salted_join(
        ranked, peer_counts, _RANKING_KEY, salt="figure", like=value_counts
    ).select(*_METRIC_VALUE_KEY, percentile.alias("percentile"))
    return salted_join(
        metric_values, percentile_lookup, _METRIC_VALUE_KEY, salt="player_name"
    ).select(*PLAYER_SEASON_KEY_COLS, "measure", "figure", "percentile")


def _ratio_of_sums(numerator: Column, denominator_col: str) -> Column:
    """Divide the sums over the rows with a non-null numerator and a positive denominator."""
    is_valid = numerator.isNotNull() & (col(denominator_col) > 0)
    return F.sum(when(is_valid, numerator)) / F.sum(
        when(is_valid, col(denominator_col))
    )


def player_career_totals(player_stats: DataFrame) -> DataFrame:
    """Aggregate each batter's seasons into career totals, weighting averages by playing time."""
    count_cols = ("games_played", "plate_appearances", "hits", "home_runs")
    weighted_woba = col("woba") * col("plate_appearances")
    return (
        batter_seasons(player_stats, *count_cols, "at_bats", "woba")
        .groupBy("player_name")
        .agg(
            F.count("*").cast("int").alias("seasons"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            *[F.sum(name).alias(name) for name in count_cols],
            _ratio_of_sums(col("hits"), "at_bats").alias("batting_avg"),
            _ratio_of_sums(weighted_woba, "plate_appearances").alias("woba"),
        )
    )


def player_season_changes(player_stats: DataFrame) -> DataFrame:
    """Compute each batter's year-over-year changes and the previous season's wOBA minus xwOBA."""
    metric_cols = ("home_runs", "woba", "xwoba", "barrel_pct")
    seasons = batter_seasons(player_stats, *metric_cols)
    pairs = pair_consecutive_seasons(
        seasons.withColumn("home_runs", col("home_runs").cast("long"))
    )
    previous_season = col("earlier")
    return pairs.select(
        *PLAYER_SEASON_KEY_COLS,
        *[
            (col(name) - previous_season[name]).alias(f"{name}_change")
            for name in metric_cols
        ],
        (previous_season["woba"] - previous_season["xwoba"]).alias("previous_luck"),
    )


def player_recent_form(
    player_stats: DataFrame, stat_updates: DataFrame, lookback_seconds: int = 7 * DAY
) -> DataFrame:
    """Compute the change in each batter's season counts over at least the last `lookback_seconds`."""
    count_cols = ("at_bats", "hits", "home_runs")
    columns = ("id", *PLAYER_SEASON_KEY_COLS, "last_updated", *count_cols)
    existing = player_stats.select(*columns)
    updates = stat_updates.select(*columns)
    new_updates = updates.distinct().join(existing, "id", "left_anti")
    snapshots = existing.union(new_updates).where(isnotnull("season"))

    snapshot = struct(
        *STATS_ORDER_COLS, *[col(name).cast("long").alias(name) for name in count_cols]
    )
    latest_snapshots = snapshots.groupBy(*PLAYER_SEASON_KEY_COLS).agg(
        F.max(snapshot).alias("end")
    )
    intervals = (
        salted_join(
            snapshots,
            latest_snapshots,
            PLAYER_SEASON_KEY_COLS,
            salt="id",
            like=existing.union(updates),
        )
        .where(seconds_between("last_updated", "end.last_updated") >= lookback_seconds)
        .groupBy(*PLAYER_SEASON_KEY_COLS)
        .agg(F.max(snapshot).alias("start"), F.max("end").alias("end"))
    )
    deltas = intervals.select(
        *PLAYER_SEASON_KEY_COLS,
        col("start.last_updated").alias("from_time"),
        col("end.last_updated").alias("to_time"),
        *[(col("end")[name] - col("start")[name]).alias(name) for name in count_cols],
    )
    batting_avg = when(col("at_bats") > 0, try_divide("hits", "at_bats"))
    return deltas.withColumn("batting_avg", batting_avg)


def _safe_correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation, or null (not an error or noise) if a column is constant."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(has_variance, try_divide(covar_pop(left, right), stddev_product))


def measure_stability(
    player_stats: DataFrame, min_plate_appearances: int = 300
) -> DataFrame:
    """Correlate each metric with its own value, and with wOBA, in a qualified batter's next season."""
    qualified_seasons = batter_seasons(
        player_stats, "plate_appearances", *BATTER_METRIC_COLS
    ).where(col("plate_appearances") >= min_plate_appearances)
    metric_structs = [
        struct(
            lit(name).alias("measure"),
            col("earlier")[name].alias("before"),
            col(name).alias("after"),
        )
        for name in BATTER_METRIC_COLS
    ]
    pairs = (
        pair_consecutive_seasons(qualified_seasons)
        .select("woba", inline(array(*metric_structs)))
        .dropna()
    )
    all_metrics = player_stats.sparkSession.range(1).select(
        explode(lit(list(BATTER_METRIC_COLS))).alias("measure")
    )
    return (
        pairs.unionByName(all_metrics, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            F.count("woba").alias("pairs"),
            _safe_correlation("before", "after").alias("repeat_correlation"),
            _safe_correlation("before", "woba").alias("woba_correlation"),
        )
    )
