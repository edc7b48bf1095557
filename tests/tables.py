"""Helpers for building and reading small test tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from oddsmill.schemas import TABLE_SCHEMAS
from oddsmill.sources.tables import table_path
from oddsmill.store.table import Table

_FILE_COUNTER = count()


def utc_timestamp(text: str = "2025-10-26 12:00", **offset: float) -> datetime:
    """Return a UTC timestamp, optionally offset by days, hours, minutes or seconds."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC) + timedelta(**offset)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing values are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` and return its path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def write_landing_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Write a new Parquet file with the named table's schema to `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), folder / f"{next(_FILE_COUNTER)}.parquet"
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at(table_name: str, after_write: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a table's commit and assert that the block raises."""
    original_commit = Table._commit

    def commit_with_failure(table: Table, *args: object) -> object:
        if not table.path.endswith(f"/{table_name}"):
            return original_commit(table, *args)
        if after_write:
            original_commit(table, *args)
        raise RuntimeError("stopped on purpose")

    with patch.object(Table, "_commit", commit_with_failure), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
