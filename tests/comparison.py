"""Comparing results with what DuckDB or plain Python gives."""

import math
import tomllib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmill.schemas import TABLE_SCHEMAS
from oddsmill.sources.tables import table_path

RESULT_SHAPES = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB over the folder's tables."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            database.read_parquet(table_path(data_dir, name)).create_view(name)
        return database.sql(statement).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """The rows as dictionaries, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _sort_key(row: dict) -> tuple:
    exact = [(v is None, str(v)) for v in row.values() if not isinstance(v, float)]
    return exact, [round(v, 6) for v in row.values() if isinstance(v, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_shape(query: str | None, result: DataFrame, rows: list[dict]) -> None:
    """The result has the columns, types and unique key that are listed for the query, if any."""
    if shape := RESULT_SHAPES.get(query, {}):
        assert result.dtypes == [
            tuple(column.split()) for column in shape["columns"].split(",")
        ]
    if "key" in shape:
        keys = {tuple(row[name] for name in shape["key"].split(", ")) for row in rows}
        assert len(keys) == len(rows)


def assert_same_rows(
    result: DataFrame,
    expected: Iterable[dict],
    in_order: bool = False,
    query: str | None = None,
) -> None:
    """The result holds exactly the expected rows, judged by its columns, in the `query`'s shape."""
    found = to_records(result)
    assert_shape(query, result, found)
    names = result.columns
    wanted = [{name: row[name] for name in names} for row in expected]
    if not in_order:
        found = sorted(found, key=_sort_key)
        wanted = sorted(wanted, key=_sort_key)
    for left, right in zip(found, wanted):
        assert all(
            map(_values_match, left.values(), right.values())
        ), f"{left} != {right}"
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"


def assert_matches_sql(
    result: DataFrame,
    data_dir: str,
    statement: str,
    in_order: bool = False,
    query: str | None = None,
) -> None:
    """The result has the statement's columns and rows."""
    expected = run_sql(data_dir, statement)
    assert result.columns == expected.column_names
    assert_same_rows(result, to_records(expected), in_order, query)
