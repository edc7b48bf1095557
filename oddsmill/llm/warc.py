"""Read and write WARC 1.1 archives with Zstandard dictionary compression, per the IIPC spec.

An archive begins with a skippable frame that holds the dictionary. Each record is a separate frame,
so it can be read given only the dictionary and its offset. Files are committed by Spark's writer,
so any file system that Spark supports works, and task retries leave no partial output.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from oddsmill import files
from oddsmill.llm.batches import Batches, split_batches
from oddsmill.llm.homes import select_with_home_partition, iter_partitions_with_messages
from oddsmill.llm.sampling import bounded_sample
from oddsmill.llm.shelf import PartitionStore, check_store_access, write_scratch_store
from oddsmill.operators.skew import salted_join
from oddsmill.session import materialize

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A skippable frame header is a magic number and a length. DICTIONARY_MAGIC marks the dictionary
# frame, and EXTENSION_MAGIC marks an extension frame that readers ignore.
_SKIPPABLE_HEADER_FORMAT = "<II"
DICTIONARY_MAGIC = 0x184D2A5D
EXTENSION_MAGIC = 0x184D2A50

DICTIONARY_BYTES = 112_640
# Samples are passed to Zstandard in chunks. Training needs a minimum chunk count and dictionary size.
_SAMPLE_CHUNK_BYTES = 1 << 14
_MIN_SAMPLE_CHUNKS = 8
_MIN_DICTIONARY_BYTES = 256
_RENAME_THREADS = 32
_READ_BYTES = 1 << 14
_BATCH_BYTES = 1 << 22

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    max_sample_records: int = 2000,
    sample_bytes: int = 1 << 26,
    archive_bytes: int = 1 << 25,
    level: int = 3,
) -> None:
    """Write a WARC record for each row of `pages` (`page_id`, `url`, `html`) to a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest page_id is
    written as a response and the others as revisits of it. A null html or url is treated as empty.
    A page with a null page_id is always a response. Duplicate rows produce duplicate records, and
    empty input produces no archive. Files roll over once they reach `archive_bytes`, without
    splitting a record. Payloads are never shuffled: revisit metadata is routed back to the source
    partitions instead.

    The dictionary is trained on at most `max_sample_records` records of any size, with
    `sample_bytes` divided equally among their payloads. A payload over its budget is truncated to
    its head and tail. Training is skipped only if there is too little data: under eight small
    records or about 2,500 bytes.
    """
    spark = pages.sparkSession
    check_store_access(spark)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    columns = (
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    rows = select_with_home_partition(pages, *columns).withColumn(
        "digest", sha2("payload", 256)
    )
    revisits = write_scratch_store(
        _find_revisits(rows, min_revisit_bytes), "home", "revisits"
    )
    dictionary = _build_dictionary(
        _sample_records(rows, date, max_sample_records, sample_bytes), level
    )
    # The text writer preserves raw bytes but requires a line separator, so use an empty skippable frame.
    rows.mapInArrow(
        partial(_compress_archives, revisits, date, dictionary, level, archive_bytes),
        "archive binary",
    ).select(col("archive").cast("string")).write.option("maxRecordsPerFile", 1).text(
        folder,
        compression="none",
        lineSep=_build_skippable_frame(EXTENSION_MAGIC, b"").decode(),
    )
    _rename_archives(spark, folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder's archives, using `RECORD_SCHEMA`.

    `archive` and `offset` locate a record's frame. A response's size and digest are computed from
    the bytes read. A revisit has no payload and reports the size and digest of the response it
    refers to. A corrupt or truncated archive raises an error.
    """
    archives = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"{{*{SUFFIX},part-*.txt}}"
    )
    return archives.select("path", "content").mapInArrow(
        _extract, from_arrow_schema(RECORD_SCHEMA)
    )


def _find_revisits(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Find duplicate pages and their original (`refers_to`), shuffling digests instead of payloads."""
    eligible = rows.where(
        col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = materialize(eligible.select("home", "page_id", "digest"), "digests")
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        salted_join(digests, originals, ["digest"], salt="page_id")
        .where(col("page_id") != col("refers_to"))
        .select("home", "page_id", "digest", "refers_to")
        .repartition("home")
        .distinct()
    )


def _sample_records(
    rows: DataFrame, date: str, max_records: int, max_bytes: int
) -> list[bytes]:
    row_count = rows.count()
    half_budget = max(max_bytes // (2 * max(min(row_count, max_records), 1)), 1)
    payload = col("payload")
    head_and_tail = concat(
        substring(payload, 1, half_budget),
        substring(payload, -half_budget, half_budget),
    )
    truncated = when(F.length(payload) > 2 * half_budget, head_and_tail).otherwise(
        payload
    )
    sample = bounded_sample(
        rows.withColumn("payload", truncated), "page_id", max_records, lit(row_count)
    )
    return [
        _build_record(page, date)
        for page in sample.toArrow().sort_by("page_id").to_pylist()
    ]


def _build_dictionary(records: list[bytes], level: int) -> bytes:
    chunks = [
        record[start : start + _SAMPLE_CHUNK_BYTES]
        for record in records
        for start in range(0, len(record), _SAMPLE_CHUNK_BYTES)
    ]
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 10)
    if len(chunks) < _MIN_SAMPLE_CHUNKS or size < _MIN_DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(size, chunks, k=256, d=8, level=level).as_bytes()


def _build_record(page: Mapping, date: str, original: int | None = None) -> bytes:
    """Build a response record (HTTP headers and payload), or a revisit of `original` (headers only)."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        page["payload"] if original is None else b""
    )
    warc_headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        warc_headers["WARC-Profile"] = REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(original, page["digest"], date)
        warc_headers["Refers-To-Page-ID"] = original
    return _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def _format_headers(start_line: str, headers: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _build_skippable_frame(magic: int, contents: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(contents)) + contents


def _compress_archives(
    revisits: PartitionStore,
    date: str,
    dictionary: bytes,
    level: int,
    limit: int,
    batches: Batches,
) -> Batches:
    """Compress pages into archives, yielding one binary row per archive."""

    def index_by_page(revisit_table: pa.Table) -> dict[tuple, int]:
        return {
            (row["page_id"], row["digest"]): row["refers_to"]
            for row in revisit_table.to_pylist()
        }

    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        level, dict_data=zstd_dict, write_checksum=True
    )
    dictionary_frame = (
        _build_skippable_frame(DICTIONARY_MAGIC, dictionary) if dictionary else b""
    )
    archive = bytearray(dictionary_frame)
    page_batches = split_batches(batches, _BATCH_BYTES, "payload")
    for batch, originals in iter_partitions_with_messages(
        page_batches, revisits, index_by_page
    ):
        for page in batch.to_pylist():
            original = originals.get((page["page_id"], page["digest"]))
            archive += compressor.compress(_build_record(page, date, original))
            if len(archive) >= limit:
                yield pa.record_batch({"archive": [archive]})
                archive = bytearray(dictionary_frame)
    if len(archive) > len(dictionary_frame):
        yield pa.record_batch({"archive": [archive]})


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename the newly written part files to use the suffix that WARC tools expect.

    `read_warc` also matches the original file names, so an interrupted rename loses no data.
    """
    file_system, location = files.locate(spark, folder)

    def rename(file_status: object) -> None:
        file_name = file_status.getPath().getName()
        if file_name.endswith(".txt") and file_status.getLen():
            target_path = location.suffix(f"/{file_name.removesuffix('.txt')}{SUFFIX}")
            if not file_system.rename(file_status.getPath(), target_path):
                raise OSError(f"Cannot rename {file_name}.")

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(rename, file_system.listStatus(location)))


def _extract(batches: Batches) -> Batches:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, record in _iter_frames(memoryview(content.as_buffer())):
                if fields := _parse_record(record):
                    records.append({"archive": path, "offset": offset, **fields})
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed contents of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while (start := position) < len(archive):
        magic, length = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, archive, start)
        if magic & ~0xF == EXTENSION_MAGIC:
            position += struct.calcsize(_SKIPPABLE_HEADER_FORMAT) + length
            if magic == DICTIONARY_MAGIC:
                dictionary = bytes(archive[position - length : position])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof and (chunk := archive[position : position + _READ_BYTES]):
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        if not frame.eof:
            raise ValueError(f"The archive ends inside the record at byte {start}.")
        yield start, b"".join(parts)
    if position > len(archive):
        raise ValueError("The archive ends inside a skippable frame.")


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict | None:
    warc_headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(warc_headers["content-length"])])
    algorithm, _, declared_digest = warc_headers.get(
        "warc-payload-digest", ""
    ).partition(":")
    if warc_headers["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if (
            algorithm == "sha256"
            and len(declared_digest) == len(digest)
            and declared_digest != digest
        ):
            raise ValueError(
                f"Record {warc_headers['warc-record-id']} does not match its digest."
            )
    elif warc_headers["warc-type"] == "revisit":
        size = http_headers.get("content-length")
        digest = declared_digest
        payload = None
    else:
        return None
    int_fields = {
        "page_id": warc_headers.get("page-id"),
        "refers_to": warc_headers.get("refers-to-page-id"),
        "payload_bytes": size,
    }
    return {
        **{name: int(value) for name, value in int_fields.items() if value is not None},
        "url": warc_headers["warc-target-uri"],
        "record_type": warc_headers["warc-type"],
        "payload_digest": digest,
        "payload": payload,
    }
