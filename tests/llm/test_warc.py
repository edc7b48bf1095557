"""Tests for WARC archive round trips and byte-level compatibility with other readers."""

import hashlib
import io
import random
import struct
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import DataFrameWriter

from oddsmill.llm import queries, warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    make_df,
    generate_text,
    read_stored_rows,
)

NOON = datetime(2025, 10, 26, 12, tzinfo=UTC)


def write(spark, rows, output_dir, **options):
    pages_df = make_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    warc.write_warc(pages_df, str(output_dir), NOON, **options)
    return warc.read_warc(spark, str(output_dir))


def split_dictionary(archive: bytes) -> tuple[zstandard.ZstdDecompressor, bytes]:
    magic, length = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D and archive[8:12] == bytes.fromhex("37a430ec")
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + length])
    return zstandard.ZstdDecompressor(dictionary), archive[8 + length :]


@pytest.fixture(scope="module")
def archived(spark, sample_dir, tmp_path_factory):
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    pages.append((10_000, "https://example.org/copy", pages[0][2]))
    output_dir = tmp_path_factory.mktemp("warc") / "archives"
    records = write(spark, pages, output_dir, archive_bytes=100_000).collect()
    return (
        pages,
        records,
        {path.name: path.read_bytes() for path in output_dir.glob("*.warc.zst")},
    )


def test_sample_pages_round_trip(spark, sample_dir, assert_matches_sql):
    assert_matches_sql(
        queries.warc_round_trip(spark, sample_dir), queries.ARCHIVED_PAGES_SQL
    )


def test_edge_case_pages_and_skewed_payloads_round_trip(spark, tiny_slices, tmp_path):
    # The forged record and header are synthetic test data.
    forged_record = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
    )
    random_hex = random.Random(0).randbytes(300_000).hex()
    bodies = [
        *EDGE_CASE_TEXTS,
        forged_record,
        random_hex,
        generate_text(0, 1_200_000),
        *["x" * 99, "é" * 50] * 60,
    ]
    rows = [
        (i, None if i % 2 else "a b\r\nPage-ID: 7", body)
        for i, body in enumerate(bodies)
    ]
    rows += [rows[-1], rows[13], (None, "", "é" * 50)]
    expected = []
    for page_id, _, body in rows:
        payload = (body or "").encode()
        is_revisit = body == "é" * 50 and page_id not in (13, None)
        record = ("revisit", 13, None) if is_revisit else ("response", None, payload)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    actual_df = write(spark, rows, tmp_path / "archives").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("rows", [[], [(1, "https://example.org/", "<p>")]])
def test_round_trip_with_too_few_pages_for_dictionary(spark, tmp_path, rows):
    actual_df = write(spark, rows, tmp_path / "archives").select(
        "page_id", "url", "payload"
    )
    assert_rows_equal(
        actual_df, [(page_id, url, html.encode()) for page_id, url, html in rows]
    )


@pytest.mark.parametrize("count", [1, 40])
def test_builds_dictionary_when_all_pages_are_long(spark, tmp_path, monkeypatch, count):
    rows = [
        (i, None, f"<html><head>{generate_text(i, 3_000) * 16}</html>")
        for i in range(count)
    ]
    assert min(len(html) for *_, html in rows) > 180_000
    build_spy = Mock(wraps=warc._build_dictionary)
    monkeypatch.setattr(warc, "_build_dictionary", build_spy)
    actual_df = write(spark, rows, tmp_path / "archives", sample_bytes=1_000_000)
    assert_rows_equal(
        actual_df.select("page_id", "payload"),
        [(i, html.encode()) for i, _, html in rows],
    )
    assert sum(map(len, build_spy.call_args.args[0])) < 1_000_000 + 500 * count
    assert all(
        split_dictionary(file.read_bytes()) for file in tmp_path.glob("*/*.warc.zst")
    )


@pytest.mark.parametrize(
    "body", [b"", b"x" * 200_000, random.Random(0).randbytes(50_000)], ids=len
)
def test_builds_dictionary_from_degenerate_samples(body):
    assert warc._build_dictionary([b"WARC/1.1\r\n" * 40 + body] * 8, level=3)


def test_many_revisits_do_not_shuffle_payloads(
    spark, tiny_slices, tmp_path, monkeypatch
):
    rows = [(i, None, generate_text(i % 50, 60)) for i in range(1_000)]
    pages_df = make_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    pages_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/pages"
    )
    plans = []
    original_write_text = DataFrameWriter.text

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write_text(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "text", capture_plan_and_write)
    warc.write_warc(
        spark.read.parquet(f"{tmp_path}/pages"), f"{tmp_path}/archives", NOON
    )
    assert len(plans) == 1 and "Exchange" not in plans[0]
    actual_df = warc.read_warc(spark, f"{tmp_path}/archives").select(
        "page_id", "refers_to"
    )
    assert_rows_equal(
        actual_df, [(i, i % 50 if i >= 50 else None) for i in range(1_000)]
    )


def test_records_support_random_access_by_offset(archived):
    _, records, archives = archived
    headers_by_page_id = {}
    for record in records:
        archive = archives[Path(record.archive).name]
        record_bytes = (
            split_dictionary(archive)[0]
            .decompressobj()
            .decompress(archive[record.offset :])
        )
        header, _, block = record_bytes.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers_by_page_id[record.page_id] = fields = dict(
            line.split(": ", 1) for line in lines
        )
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-10-26T12:00:00Z")
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert (
        headers_by_page_id[10_000]["WARC-Refers-To"]
        == headers_by_page_id[0]["WARC-Record-ID"]
    )
    assert len(
        {fields["WARC-Record-ID"] for fields in headers_by_page_id.values()}
    ) == len(records)


def test_dictionary_reduces_compressed_size(archived):
    pages, _, archives = archived
    size_with_dictionary, records = 0, []
    for archive in archives.values():
        decompressor, frames = split_dictionary(archive)
        size_with_dictionary += len(frames)
        stream = decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        )
        records += stream.read().split(b"WARC/1.1\r\n")[1:]
    assert len(records) == len(pages)
    assert size_with_dictionary < 0.8 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_detects_truncation_and_corruption(archived):
    # Deliberately truncate the archive, then flip a bit in it.
    archive = bytearray(max(archived[2].values(), key=len))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc._iter_frames(memoryview(archive)[:-30]))
    archive[-30] ^= 1
    with pytest.raises(zstandard.ZstdError):
        list(warc._iter_frames(memoryview(archive)))
