"""Approximate aggregates from mergeable sketches, for histories too large to rescan."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    unix_date,
    xxhash64,
)

from oddsmill.functions.dates import utc_day, week_start
from oddsmill.operators.ranking import top_per_key

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_game_sketches(odds: DataFrame) -> DataFrame:
    """Compute a snapshot count and an HLL sketch of game IDs per sport, provider and UTC day."""
    # Hash the key first because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("game_id"), SKETCH_BITS)
    return (
        odds.where(isnotnull("provider"))
        .groupBy(utc_day("updated_at").alias("quote_day"), "sport", "provider")
        .agg(F.count("*").alias("snapshots"), sketch.alias("games"))
    )


def games_quoted_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate the number of distinct games each provider quoted in a date range."""
    return (
        sketches.where(col("quote_day").between(first_day, last_day))
        .groupBy("sport", "provider")
        .agg(hll_sketch_estimate(hll_union_agg("games")).alias("games"))
    )


def games_quoted_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct games each provider quoted per day and trailing week."""
    trailing_week = (
        Window.partitionBy("sport", "provider")
        .orderBy(unix_date("quote_day"))
        .rangeBetween(-6, Window.currentRow)
    )
    return sketches.select(
        "sport",
        "provider",
        "quote_day",
        "snapshots",
        hll_sketch_estimate("games").alias("games_day"),
        hll_sketch_estimate(hll_union_agg("games").over(trailing_week)).alias(
            "games_week"
        ),
    )


def line_quantiles(odds: DataFrame) -> DataFrame:
    """Estimate quantiles of the total and both moneylines per sport and UTC week."""
    line_cols = ("over_under", "moneyline_home", "moneyline_away")
    summaries = [
        struct(
            lit(line_col).alias("line_name"),
            F.count(line_col).alias("n"),
            percentile_approx(
                col(line_col).cast("double"),
                list(QUANTILES.values()),
                QUANTILE_ACCURACY,
            ).alias("quantiles"),
        )
        for line_col in line_cols
    ]
    return (
        odds.groupBy("sport", week_start("updated_at").alias("week_start"))
        .agg(array(*summaries).alias("lines"))
        .select("sport", "week_start", inline("lines"))
        .where(col("n") > 0)
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def busiest_games(odds: DataFrame, count: int = 20) -> DataFrame:
    """Return the top `count` games of each sport by snapshot count.

    The counts are exact. Shuffling each task's partial counts across many reducers is cheaper
    than merging a sufficiently accurate frequent-items sketch from every task in a single reducer.
    """
    totals = odds.groupBy("sport", "game_id").agg(F.count("*").alias("snapshots"))
    ranked = top_per_key(totals, ["sport"], [desc("snapshots"), "game_id"], count)
    return ranked.select("sport", "place", "game_id", "snapshots")
