"""Data quality checks on the odds history and the batter statistics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from oddsmill.functions.dates import seconds_between
from oddsmill.functions.lines import has_no_lines
from oddsmill.functions.prices import has_valid_prices
from oddsmill.functions.text import labels_where
from oddsmill.operators.frames import estimate_sort_partitions
from oddsmill.operators.series import Series
from oddsmill.operators.skew import (
    join_bounded_lookup,
    find_skewed_keys,
    salt_skewed_keys,
)
from oddsmill.schemas import (
    BATTER_COUNT_COLS,
    GAME_KEY_COLS,
    GAME_PROVIDER_KEY_COLS,
    ODDS_SCHEMA,
    get_snapshot_order_cols,
)
from oddsmill.store.table import publish

# Leaderboards show averages and rates to three decimals.
RATE_TOLERANCE = 0.001

_CONTENT_COLUMNS = tuple(name for name in ODDS_SCHEMA.names if name != "id")


class ValidationTables(NamedTuple):
    """The clean and quarantine tables that validated rows were written to."""

    clean: DataFrame
    quarantine: DataFrame


def check_odds(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Validate each snapshot, listing its failed checks in `reasons` (empty if it is valid).

    The history is shuffled once, by game, which co-locates each snapshot with its game and its
    duplicates.
    """
    num_partitions = estimate_sort_partitions(odds, games)
    salted_odds, known_games, join_key = salt_skewed_keys(
        _group_duplicates(odds.select(ODDS_SCHEMA.names)),
        games.select(*GAME_KEY_COLS),
        GAME_KEY_COLS,
        "copy_group",
        like=odds,
    )
    known_games = (
        known_games.repartition(num_partitions, *join_key)
        .distinct()
        .withColumn("is_known", lit(True))
    )
    salted_odds = salted_odds.repartition(num_partitions, *join_key).join(
        known_games.hint("shuffle_hash"), join_key, "left"
    )
    duplicate_window = Window.partitionBy(
        *dict.fromkeys(("copy_group", *join_key, *_CONTENT_COLUMNS))
    )
    rules = {
        "unknown_game": isnull("is_known") & isnotnull("sport") & isnotnull("game_id"),
        "no_provider": isnull("provider"),
        "no_lines": has_no_lines(),
        "bad_price": ~has_valid_prices(),
        "duplicate": col("id")
        > coalesce("original", F.min("id").over(duplicate_window)),
    }
    return salted_odds.select(*ODDS_SCHEMA.names, labels_where(rules).alias("reasons"))


def _group_duplicates(odds: DataFrame) -> DataFrame:
    """Add a `copy_group` hash shared by duplicate snapshots.

    Rows in a duplicate group too large for one task get the group's lowest id in `original`
    instead, so they do not need to be in the same partition.
    """
    content_hash = xxhash64(*_CONTENT_COLUMNS)
    content_struct = struct(*_CONTENT_COLUMNS)
    skewed_keys = find_skewed_keys(odds, _CONTENT_COLUMNS)
    if skewed_keys is None:
        return odds.withColumns(
            {"copy_group": content_hash, "original": lit(None).cast("long")}
        )
    original_ids = (
        odds.join(broadcast(skewed_keys), content_hash == col("_match"), "left_semi")
        .groupBy(content_struct.alias("_match"))
        .agg(F.min("id").alias("original"))
    )
    group_hash = when(isnull("original"), content_hash).otherwise(xxhash64("id"))
    return join_bounded_lookup(odds, original_ids, content_struct).withColumn(
        "copy_group", group_hash
    )


def _is_rate_inconsistent(
    rate_col: str, numerator_col: str, denominator_col: str
) -> Column:
    computed_rate = when(
        col(denominator_col) > 0, try_divide(numerator_col, denominator_col)
    )
    return F.abs(col(rate_col) - computed_rate) > RATE_TOLERANCE


def check_player_stats(player_stats: DataFrame) -> DataFrame:
    """Validate each batter row, listing its failed consistency checks in `reasons`."""
    hits, at_bats = col("hits"), col("at_bats")
    hit_type_counts = [
        col(hit_type).cast("long") for hit_type in ("singles", "doubles", "home_runs")
    ]
    rules = {
        "no_season": isnull("season"),
        "negative_count": least(*BATTER_COUNT_COLS) < 0,
        "count_order": (hits > at_bats) | (at_bats > col("plate_appearances")),
        "hit_types": sum(hit_type_counts) > hits,
        "average_mismatch": _is_rate_inconsistent("batting_avg", "hits", "at_bats"),
        "rate_mismatch": _is_rate_inconsistent(
            "strikeout_rate", "strikeouts", "plate_appearances"
        )
        | _is_rate_inconsistent("walk_rate", "walks", "plate_appearances"),
    }
    return player_stats.withColumn("reasons", labels_where(rules))


def quarantine(checked_df: DataFrame, path: str) -> DataFrame:
    """Write the invalid rows, with all their columns and `reasons`, to the table at `path`."""
    return publish(checked_df.where(size("reasons") > 0), path)


def write_with_quarantine(checked_df: DataFrame, path: str) -> ValidationTables:
    """Write valid rows to a clean table under `path` and complete invalid rows to a quarantine table.

    Both are partitions of a single write, so each row lands in exactly one even if the job is
    interrupted.
    """
    status = when(size("reasons") == 0, "clean").otherwise("quarantine")
    published = publish(
        checked_df.withColumn("verdict", status), path, partition_by=("verdict",)
    )
    valid_df, invalid_df = (
        published.where(col("verdict") == name).drop("verdict")
        for name in ValidationTables._fields
    )
    return ValidationTables(valid_df.drop("reasons"), invalid_df)


def odds_coverage(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Report games without odds, odds without a game, and how stale each game's odds are."""
    odds_per_game = (
        odds.groupBy(*GAME_PROVIDER_KEY_COLS)
        .agg(count("*").alias("snapshots"), F.max("updated_at").alias("last_updated"))
        .groupBy(*GAME_KEY_COLS)
        .agg(
            F.sum("snapshots").alias("snapshots"),
            count("provider").alias("providers"),
            F.max("last_updated").alias("last_updated"),
        )
    )
    max_updated_at = odds.agg(F.max("updated_at")).scalar()
    status = (
        when(isnull("snapshots"), "no_odds")
        .when(isnull("is_known"), "no_game")
        .otherwise("covered")
    )
    known_games = games.select(*GAME_KEY_COLS, lit(True).alias("is_known"))
    return known_games.join(odds_per_game, list(GAME_KEY_COLS), "full").select(
        "sport",
        "game_id",
        status.alias("status"),
        coalesce("snapshots", lit(0)).alias("snapshots"),
        coalesce("providers", lit(0)).alias("providers"),
        "last_updated",
        floor(seconds_between("last_updated", max_updated_at)).alias("age_seconds"),
    )


def total_spikes(
    odds: DataFrame, radius: int = 5, min_neighbours: int = 4, factor: float = 2.0
) -> DataFrame:
    """Find totals that differ from their neighbours' median by a ratio of more than `factor`.

    The neighbours are the `radius` totals on either side within the same game.
    """
    output_cols = ("id", "sport", "game_id", "provider", "updated_at", "over_under")
    order_cols = get_snapshot_order_cols(odds)
    quotes = odds.where(isnotnull("over_under")).select(
        *GAME_PROVIDER_KEY_COLS, *order_cols, "over_under"
    )
    totals = Series.of(quotes, GAME_KEY_COLS, order_cols)
    total = col("over_under")
    median = col("typical_total")
    num_neighbours = size("nearby")
    # The median lies between the min and max, so this prefilter drops most rows without sorting.
    is_candidate = (total > array_min("nearby") * factor) | (
        total < array_max("nearby") / factor
    )
    median_low, median_high = (
        get("nearby", shiftright(n, 1)) for n in (num_neighbours - 1, num_neighbours)
    )
    return (
        totals.neighbours("nearby", "over_under", radius)
        .where(is_candidate)
        .withColumn("nearby", sort_array(array_compact("nearby")))
        .where(num_neighbours >= min_neighbours)
        .select(*output_cols, ((median_low + median_high) / 2).alias("typical_total"))
        .where((total > median * factor) | (total < median / factor))
    )
