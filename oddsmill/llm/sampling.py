"""Deterministic held-out split and sampling of training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, shiftrightunsigned, xxhash64


def is_held_out() -> Column:
    """Return a predicate for the 25% evaluation split. It is false for a null `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def bounded_sample(
    df: DataFrame, key: str, size: int, stratum_size: Column | None = None
) -> DataFrame:
    """Sample at most `size` rows with distinct keys, independently of the partitioning.

    Each key is hashed to a priority between 0 and `stratum_size`, and the rows with the lowest
    values are selected. `stratum_size` defaults to the total row count; pass the size of each row's
    class for a class-balanced sample. The cutoff is computed from a small set of low values, which
    avoids sorting wide rows.
    """
    uniform = shiftrightunsigned(xxhash64(key, lit("lottery")), 11) / float(1 << 53)
    priority = uniform * (df.count() if stratum_size is None else stratum_size)
    candidates = df.select(priority.alias("ticket")).where(
        col("ticket") <= 2 * size + 20
    )
    cutoff = candidates.orderBy("ticket").limit(size).agg(F.max("ticket")).first()[0]
    return df.where(priority <= lit(cutoff)).dropDuplicates([key])
