"""Feed health monitoring: ingestion gaps, schema profiling and volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    grouping,
    inline,
    isnotnull,
    lag,
    lit,
    when,
)

from oddsmill.functions.dates import HOUR, period_index, seconds_between, utc_day
from oddsmill.schemas import GAME_KEY_COLS
from oddsmill.sources.fields import field_counts
from oddsmill.sources.payloads import PAYLOAD_METADATA_COLS, repartition_for_parsing
from oddsmill.sources.schedule import MLB_SCHEDULE
from oddsmill.sources.scoreboard import NFL_SCOREBOARD


def feed_gaps(payloads: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between each feed's non-empty payloads.

    Such a gap cannot fit inside a time bucket of that length, so each bucket is pre-aggregated to
    its earliest and latest fetch time. The window then processes one row per bucket, regardless of
    payload volume.
    """
    time_buckets = (
        payloads.where(col("body") != "")
        .groupBy("feed", period_index("fetched_at", threshold_seconds))
        .agg(F.min("fetched_at").alias("gap_end"), F.max("fetched_at").alias("latest"))
    )
    gap_start = lag("latest").over(Window.partitionBy("feed").orderBy("latest"))
    gap_seconds = seconds_between("gap_start", "gap_end")
    return (
        time_buckets.select("feed", gap_start.alias("gap_start"), "gap_end")
        .where(gap_seconds > threshold_seconds)
        .withColumn("gap_seconds", floor(gap_seconds))
    )


def payload_field_profile(payloads: DataFrame) -> DataFrame:
    """Profile the JSON feeds: counts and first/last seen times per JSON path and value type."""
    json_payloads = payloads.where(
        col("feed").isin(MLB_SCHEDULE.name, NFL_SCOREBOARD.name)
    )
    return (
        repartition_for_parsing(json_payloads)
        .select(*PAYLOAD_METADATA_COLS, field_counts(col("body")).alias("fields"))
        .dropDuplicates(["payload_id"])
        .select("feed", "fetched_at", inline("fields"))
        .groupBy("feed", "json_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("payloads"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def quote_activity_rollup(odds: DataFrame) -> DataFrame:
    """Roll up quote volume and completeness by sport, provider and UTC day, with subtotals.

    The only large shuffle produces one row per game and grain, which avoids a distinct count of
    games.
    """
    count_aggs = {
        "snapshots": count("*"),
        "with_spread": count("spread_details"),
        "with_total": count("over_under"),
        "with_moneylines": count_if(
            isnotnull("moneyline_home") & isnotnull("moneyline_away")
        ),
    }
    dimensions = ("provider", "quote_day")
    grain = (
        when(grouping("provider") == 1, "sport")
        .when(grouping("quote_day") == 1, "provider")
        .otherwise("day")
    )
    game_counts = (
        odds.withColumn("quote_day", utc_day("updated_at"))
        .groupingSets(
            [(*GAME_KEY_COLS, *dimensions[:depth]) for depth in (2, 1, 0)],
            *GAME_KEY_COLS,
            *dimensions
        )
        .agg(
            grain.alias("grain"),
            *[expr.alias(name) for name, expr in count_aggs.items()]
        )
    )
    # Each game belongs to one sport, so its sport-level row can be reused for the grand total.
    grains = when(col("grain") == "sport", lit(["sport", "all"])).otherwise(
        array("grain")
    )
    snapshot_sum, *completeness_sums = (F.sum(name).alias(name) for name in count_aggs)
    return (
        game_counts.withColumn("grain", explode(grains))
        .groupBy(
            "grain",
            when(col("grain") != "all", col("sport")).alias("sport"),
            *dimensions
        )
        .agg(snapshot_sum, count("*").alias("games"), *completeness_sums)
    )
