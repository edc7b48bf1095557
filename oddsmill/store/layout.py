"""Table partitioning and bucketing, so that an update rewrites only the affected partitions."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from oddsmill.operators.frames import BYTES_PER_FILE

# Spark config key for the target bucket size. Buckets may grow to twice this size.
BUCKET_BYTES_CONF_KEY = "spark.oddsmill.bucketBytes"
BUCKET_COL = "bucket"


@dataclass(frozen=True)
class PartitionLayout:
    """A table's physical layout: one partition per combination of `partition_by` values and bucket.

    Partition columns are never null. Rows are bucketed by a hash of the `bucket_by` expressions,
    and the bucket count doubles as the table grows. Each file is sorted by the `sort_by`
    expressions.
    """

    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    least_buckets: int = 1

    @property
    def folders(self) -> tuple[str, ...]:
        """The partition directory columns, including the bucket column if the table is bucketed."""
        return (*self.partition_by, BUCKET_COL) if self.bucket_by else self.partition_by

    def buckets_for(self, spark: SparkSession, size_bytes: int) -> int:
        """Return the number of buckets for a table of the given size."""
        if not self.bucket_by:
            return 1
        return max(
            self.least_buckets,
            1 << (size_bytes // get_target_bucket_bytes(spark)).bit_length(),
        )

    def with_bucket(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Add the bucket column if the table is bucketed."""
        bucket = expr(
            f"int(pmod(xxhash64({', '.join(self.bucket_by)}), {num_buckets}))"
        )
        return df.withColumn(BUCKET_COL, bucket) if self.bucket_by else df

    def parts_of(self, df: DataFrame, num_buckets: int) -> set[int]:
        """Return the ids of the partitions that the rows of `df` belong to, one per directory."""
        if not self.folders:
            return {0}
        ids_df = (
            self.with_bucket(df, num_buckets).selectExpr(self._part_number()).distinct()
        )
        return {partition_id for (partition_id,) in ids_df.collect()}

    def is_in(self, partition_ids: Collection[int]) -> str:
        """Return a SQL predicate for the given partitions that supports partition pruning."""
        return (
            f"{self._part_number()} IN ({', '.join(map(str, partition_ids))})"
            if partition_ids
            else "false"
        )

    def _part_number(self) -> str:
        # Spark reads an empty-string partition value back as null.
        hash_args = ", ".join(f"coalesce(string({name}), '')" for name in self.folders)
        return f"xxhash64({hash_args})" if hash_args else "0"


def get_target_bucket_bytes(spark: SparkSession) -> int:
    """Return the target bucket size in bytes."""
    return int(spark.conf.get(BUCKET_BYTES_CONF_KEY, str(BYTES_PER_FILE)))
