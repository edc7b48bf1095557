"""Read query inputs from `data_dir`: a directory of Parquet tables, a store or an archive."""

from pyspark.sql import DataFrame, SparkSession

from oddsmill import files
from oddsmill.schemas import TABLE_SCHEMAS
from oddsmill.sources.tables import read_parquet_table
from oddsmill.store.catalog import Store
from oddsmill.streaming.archive import PayloadArchive


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A store's odds table also includes `write_order`."""
    if not files.list_names(spark, f"{data_dir}/{name}"):
        return read_parquet_table(spark, data_dir, name)
    tables = {
        **Store(spark, data_dir).tables,
        "payloads": PayloadArchive(spark, data_dir).payloads,
    }
    order_cols = ["write_order"] if name == "odds" else []
    return tables[name].read().select(*TABLE_SCHEMAS[name].names, *order_cols)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
