"""Tests that UDFs receive untruncated bodies in batches of a few MB. All bodies are synthetic."""

from collections.abc import Iterator
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from oddsmill.plans import monitoring
from oddsmill.queries import all_queries
from oddsmill.sources import pages
from tests import bodies
from tests.tables import utc_timestamp, settings, write_tables

QUERIES = all_queries()
PADDING = " " * (1 << 20)
MAX_BATCH_BYTES = 4 << 20


def enforce_batch_size_limit(body: Column) -> Column:
    """Pass bodies through unchanged, raising if a multi-row batch exceeds `MAX_BATCH_BYTES`."""

    @arrow_udf("string")
    def check_batch_size(batch: pa.Array) -> pa.Array:
        if len(batch) > 1 and batch.nbytes > MAX_BATCH_BYTES:
            raise ValueError(f"A batch of {batch.nbytes} bytes")
        return batch

    return check_batch_size(body)


@pytest.fixture(autouse=True)
def weighed_pages(spark) -> Iterator[None]:
    odds_tables = pages.odds_tables
    with (
        settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}),
        patch.object(
            pages,
            "odds_tables",
            lambda body: odds_tables(enforce_batch_size_limit(body)),
        ),
    ):
        yield


@pytest.fixture
def count(spark) -> int:
    """Return a number of padded bodies large enough to exceed `MAX_BATCH_BYTES` on every core."""
    return 6 * spark.sparkContext.defaultParallelism


def make_payloads(count: int, body: str, feed: str = "nfl_sportsbook") -> list[dict]:
    return [
        {
            "payload_id": i,
            "feed": feed,
            "fetched_at": utc_timestamp("2025-11-02", seconds=i),
            "body": body,
        }
        for i in range(count)
    ]


def test_retraction_parses_pages_in_small_batches(spark, tmp_path, count):
    data_dir = write_tables(
        tmp_path, payloads=make_payloads(count, PADDING + bodies.SPORTSBOOK)
    )
    changes = QUERIES["retract_payloads"](spark, data_dir).collect()
    assert {row.table_name: row.removed for row in changes} == {
        "games": 1,
        "odds": count,
    }


def test_page_larger_than_batch_limit_is_not_truncated(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, payloads=make_payloads(1, 6 * PADDING + bodies.SPORTSBOOK)
    )
    assert QUERIES["sportsbook_rows"](spark, data_dir).count() == 3


def test_refresh_parses_pages_in_small_batches(spark, tmp_path, count):
    data_dir = write_tables(
        tmp_path, payloads=make_payloads(count, PADDING + bodies.SPORTSBOOK)
    )
    board = QUERIES["refresh_then_board"](spark, data_dir).collect()
    assert [(row.over_under, row.refreshed) for row in board] == [(47.5, True)]


def test_rejected_records_parses_pages_in_small_batches(spark, tmp_path, count):
    data_dir = write_tables(
        tmp_path, payloads=make_payloads(count, PADDING + bodies.SPORTSBOOK)
    )
    rejected = QUERIES["rejected_records"](spark, data_dir).collect()
    assert [row.reason for row in rejected] == ["unpaired_row"] * count


def test_fields_are_profiled_in_small_batches(spark, tmp_path, count):
    payloads = make_payloads(
        count, PADDING + bodies.make_scoreboard(), "nfl_scoreboard"
    )
    data_dir = write_tables(tmp_path, payloads=payloads)
    field_counts = monitoring.field_counts
    with patch.object(
        monitoring,
        "field_counts",
        lambda body: field_counts(enforce_batch_size_limit(body)),
    ):
        profile = QUERIES["payload_field_profile"](spark, data_dir).collect()
    assert [(row.json_path, row.payloads) for row in profile] == [("events", count)]
