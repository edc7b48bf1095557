"""Skewed key detection and salting for joins and repartitioning.

Sampling only affects partitioning. Every row is processed, regardless of the sample's contents.
Skewed keys are identified by hash, so a collision only causes a key to be salted unnecessarily.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from oddsmill.operators.frames import estimate_size_bytes, get_shuffle_partitions

# Session config for the maximum number of rows of one key per task. Defaults to a quarter of an
# average shuffle partition.
SLICE_ROWS_CONF = "spark.oddsmill.sliceRows"
MIN_SLICE_ROWS = 5_000
SLICES_PER_PARTITION = 4

# Maximum number of slices per table. This bounds the size of the sample and of any per-slice data
# that is collected or broadcast, regardless of table size.
MAX_SLICES = 200_000
SAMPLES_PER_SLICE = 16

_SALT_BUCKET_COL = "_lane"


def sample_for_slicing(
    df: DataFrame,
    row_count: int | None = None,
    least_rows: int = MIN_SLICE_ROWS,
    tasks: int | None = None,
) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SLICE` rows per slice, or return None if all rows fit in one.

    `least_rows` is the minimum slice size. Lower it when rows are large or expensive to process.
    Pass `tasks` if the shuffle's partition count differs from the session default.
    """
    row_count = df.count() if row_count is None else row_count
    num_slices = SLICES_PER_PARTITION * (tasks or get_shuffle_partitions(df))
    default_slice_rows = max(least_rows, row_count // num_slices)
    configured_slice_rows = df.sparkSession.conf.get(
        SLICE_ROWS_CONF, str(default_slice_rows)
    )
    slice_rows = max(
        int(configured_slice_rows), row_count / MAX_SLICES, SAMPLES_PER_SLICE
    )
    if row_count <= slice_rows:
        return None
    return df.sample(fraction=SAMPLES_PER_SLICE / slice_rows, seed=0)


def join_bounded_lookup(
    df: DataFrame, lookup: DataFrame, join_key: Column
) -> DataFrame:
    """Broadcast left join `lookup` (at most one row per slice) on `join_key` = `_match`."""
    return df.join(broadcast(lookup), join_key == col("_match"), "left").drop("_match")


def find_skewed_keys(
    df: DataFrame,
    key: Sequence[str],
    least_rows: int = MIN_SLICE_ROWS,
    tasks: int | None = None,
) -> DataFrame | None:
    """Return the hash and slice count (`_lanes`) of each key spanning multiple slices, or None."""
    sample_df = sample_for_slicing(df.select(*key), least_rows=least_rows, tasks=tasks)
    if sample_df is None:
        return None
    skewed_keys = (
        sample_df.groupBy(xxhash64(*key).alias("_match"))
        .agg((count("*") / SAMPLES_PER_SLICE).cast("int").alias("_lanes"))
        .where(col("_lanes") > 1)
        .toArrow()
    )
    return (
        df.sparkSession.createDataFrame(skewed_keys) if skewed_keys.num_rows else None
    )


def repartition_with_salt(
    df: DataFrame, key: Sequence[str], salt: str, tasks: int
) -> DataFrame:
    """Repartition evenly into `tasks` partitions, splitting only skewed keys by hashing `salt`."""
    skewed_keys = find_skewed_keys(df, key, tasks=tasks)
    if skewed_keys is None:
        return df.repartition(tasks, *key)
    salt_bucket = pmod(F.hash(salt), coalesce("_lanes", lit(1)))
    with_bucket_counts = join_bounded_lookup(df, skewed_keys, xxhash64(*key))
    return with_bucket_counts.repartition(tasks, *key, salt_bucket).drop("_lanes")


def salt_skewed_keys(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt: str,
    like: DataFrame | None = None,
    least_rows: int = MIN_SLICE_ROWS,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the skewed keys of a join and return both sides along with the new join key.

    Fact rows of a skewed key are distributed across salt buckets by the hash of column `salt`, and
    only that key's lookup rows are replicated. Pass `like` to detect skew from a DataFrame that is
    cheaper to scan than `facts`.
    """
    skewed_keys = find_skewed_keys(facts if like is None else like, key, least_rows)
    if skewed_keys is None:
        return facts, lookup, list(key)
    num_buckets = coalesce("_lanes", lit(1))
    facts, lookup = (
        join_bounded_lookup(df, skewed_keys, xxhash64(*key)) for df in (facts, lookup)
    )
    salted_facts = facts.withColumn(_SALT_BUCKET_COL, pmod(F.hash(salt), num_buckets))
    replicated_lookup = lookup.withColumn(
        _SALT_BUCKET_COL, explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted_facts.drop("_lanes"),
        replicated_lookup.drop("_lanes"),
        [*key, _SALT_BUCKET_COL],
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether the size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt: str,
    how: str = "inner",
    like: DataFrame | None = None,
    least_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Inner or left join `facts` (many rows per key) to `lookup` (few rows per key).

    A lookup within the broadcast threshold needs no shuffle. Otherwise, skewed keys are salted.
    AQE alone would not split them when an aggregation reuses the join's shuffle.
    """
    if not _fits_broadcast(lookup):
        facts, lookup, key = salt_skewed_keys(
            facts, lookup, key, salt, like, least_rows
        )
    return facts.join(lookup, list(key), how).drop(_SALT_BUCKET_COL)
