"""DataFrame helpers for controlling query plans and partitioning."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

BYTES_PER_FILE = 128 << 20
# Sorting this many snapshots takes about 100 MB per task.
ROWS_PER_TASK = 500_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate its expression only once per row.

    When the optimizer pushes a filter below a projection, it inlines the column's expression at
    every reference. It cannot push the filter below a generator.
    """
    return df.withColumn(name, explode(array(value)))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer tasks than cores; return larger scans unchanged.

    Captured pages compress so well that one small file can take minutes to parse. Such a file has
    one row group, which is read by a single task regardless of the scan's partition count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_files = (
        estimate_size_bytes(df) <= BYTES_PER_FILE
        and 0 < len(df.inputFiles()) < num_cores
    )
    return (
        df.repartition(num_cores)
        if has_few_files or df.rdd.getNumPartitions() < num_cores
        else df
    )


def repartition_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition by `partition_cols` so that tasks do not each write to every output partition.

    A skewed partition is still split across many tasks. Small inputs are spread over all cores,
    because file creation dominates their cost and Spark would coalesce them into one task.
    """
    if estimate_size_bytes(df) > BYTES_PER_FILE:
        return df.hint("rebalance", *partition_cols)
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def estimate_sort_partitions(*dfs: DataFrame) -> int:
    """Estimate the partitions needed to sort `dfs` without spilling, at least one per core."""
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(num_cores, sum(df.count() for df in dfs) // ROWS_PER_TASK)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes, without running the query."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
