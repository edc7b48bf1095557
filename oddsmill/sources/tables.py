"""Helpers for reading a data directory with one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from oddsmill.schemas import TABLE_SCHEMAS
from oddsmill.session import limit_scan_partition_size


def table_path(data_dir: str, name: str) -> str:
    """Return the table's Parquet path under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its declared schema."""
    limit_scan_partition_size(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
