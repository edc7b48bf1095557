"""Deduplicate lines shared by many documents, such as menus and notices, without shuffling text.

1. Each sufficiently long line is emitted as an occurrence: a 128-bit hash, document and position.
2. Occurrences are range-partitioned and sorted by all three. Including document and position in
   the partition key avoids skew: a line that is in every document is spread over many tasks.
3. Each task streams its partition. The first occurrences of a hash are kept, and later ones are
   dropped once enough documents have been seen. Only the two hashes at the partition boundaries
   can continue in another task. Their first few documents are regrouped by hash for a second pass.
4. The dropped positions of each document are encoded as a compressed keep bitmap, which is routed
   back to the file that holds the document and applied when that file is read again.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, xxhash64
from pyspark.sql.types import StructType

from oddsmill.llm.batches import Batches, split_batches, to_utf8_bytes
from oddsmill.llm.bitmaps import keep_bitmap, kept_items
from oddsmill.llm.homes import select_with_home_partition, iter_partitions_with_messages
from oddsmill.llm.row_streams import Rows, map_rows
from oddsmill.llm.selection import ROWS_PER_HOME_PARTITION
from oddsmill.llm.shelf import PartitionStore, check_store_access, write_scratch_store
from oddsmill.session import materialize

# Composite key that identifies a stored row even if its id is null or duplicated.
_ROW_KEY = ("home", "doc_id", "text_hash")
_OCCURRENCE_SCHEMA = (
    "line_hash binary, doc_id long, position int, home long, text_hash long"
)
_BITMAP_SCHEMA = "home long, doc_id long, text_hash long, keep_bitmap binary"
_RESULT_SCHEMA = "n_lines long, n_dropped long, keep_bitmap binary, text binary"

_MAX_BYTES_PER_CHAR = 4


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping duplicate lines.

    Text is split on line feeds. A line's key is the line with leading and trailing ASCII whitespace
    stripped and A-Z lowercased. A key of at least `least_chars` code points that occurs in at least
    `least_documents` documents is kept only in the first one: the document with the largest id if
    `largest_id_first` is set, otherwise the smallest. That document keeps every occurrence or, with
    `keep_once`, only the first.
    """

    least_chars: int = 20
    least_documents: int = 3
    largest_id_first: bool = True
    keep_once: bool = False

    def __post_init__(self) -> None:
        if self.least_documents < 1:
            raise ValueError("least_documents must be at least 1.")

    def covers(self, key: bytes) -> bool:
        """Return whether a key is long enough to be deduplicated."""
        has_enough_bytes = len(key) >= _MAX_BYTES_PER_CHAR * self.least_chars
        return has_enough_bytes or len(key.decode(errors="replace")) >= self.least_chars


def remove_shared_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    keep: Sequence[str] = ("doc_id",),
    rows_per_home: int = ROWS_PER_HOME_PARTITION,
) -> DataFrame:
    """Return each row's `keep` columns, `n_lines`, `n_dropped`, `keep_bitmap` and cleaned `text`.

    A null or empty text counts as one empty line and is returned empty. Texts are never truncated.
    Rows that share a `doc_id` count as one document, so they are not deduplicated against each
    other, and each gets its own output row. A null id sorts lowest. Empty input returns no rows.
    """
    check_store_access(docs.sparkSession)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = [name for name in keep if name not in result_schema.names]
    aliases = [f"kept_{i}" for i in range(len(passthrough_cols))]
    aliased_cols = [
        col(name).alias(alias) for name, alias in zip(passthrough_cols, aliases)
    ]
    texts = _with_row_key(docs, rows_per_home, *aliased_cols)
    store = write_scratch_store(
        _build_keep_bitmaps(texts, rule), "home", "keep-bitmaps"
    )
    schema = StructType([*(texts.schema[name] for name in aliases), *result_schema])
    deduped = texts.mapInArrow(
        partial(_apply_bitmaps, store, aliases, schema.names), schema
    )
    return deduped.toDF(*passthrough_cols, *result_schema.names).withColumn(
        "text", col("text").cast("string")
    )


def keep_bitmaps(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> DataFrame:
    """Compute the bitmaps of `remove_shared_lines` without applying them, reading the texts once.

    Returns one row per text with dropped lines: its `doc_id`, `text_hash` (`xxhash64`) and
    `keep_bitmap`. Use `bitmaps.kept_items` to apply the bitmap to the text's lines.
    """
    return (
        _build_keep_bitmaps(_with_row_key(docs, ROWS_PER_HOME_PARTITION), rule)
        .drop("home")
        .distinct()
    )


def _with_row_key(
    docs: DataFrame, rows_per_home: int, *extra_cols: Column
) -> DataFrame:
    columns = col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    texts = select_with_home_partition(docs, *columns, rows_per_home=rows_per_home)
    return texts.withColumn("text_hash", xxhash64("text"))


def _build_keep_bitmaps(texts: DataFrame, rule: LineDedupRule) -> DataFrame:
    extracted = texts.select(*_ROW_KEY, "text").mapInArrow(
        partial(_extract_line_occurrences, rule), _OCCURRENCE_SCHEMA
    )
    # Materialize because range partitioning makes an extra pass to sample the partition bounds.
    occurrences = materialize(extracted, "line-hashes")
    sort_cols = (
        "line_hash",
        (desc if rule.largest_id_first else asc)("doc_id"),
        "position",
    )

    def classify(partitioned: DataFrame, has_open_ends: bool) -> DataFrame:
        classifier = partial(_classify_occurrences, rule, has_open_ends)
        return map_rows(
            partitioned.sortWithinPartitions(*sort_cols),
            classifier,
            f"{_OCCURRENCE_SCHEMA}, goes boolean",
        )

    first_pass = materialize(
        classify(occurrences.repartitionByRange(*sort_cols), True), "line-verdicts"
    )
    boundary_drops = classify(
        first_pass.where(~col("goes")).drop("goes").repartition("line_hash"), False
    )
    dropped = (
        first_pass.where("goes")
        .unionByName(boundary_drops)
        .select(*_ROW_KEY, "position")
    )
    return map_rows(
        dropped.repartition("home").sortWithinPartitions(dropped.columns),
        _encode_bitmaps,
        _BITMAP_SCHEMA,
    )


def _extract_line_occurrences(rule: LineDedupRule, batches: Batches) -> Batches:
    """Yield an occurrence per eligible line, skipping duplicate row keys in each home partition."""
    seen_keys, current_home = set(), None
    for batch in split_batches(batches):
        row_indices, positions, hashes = [], [], []
        row_keys = zip(*(batch[name].to_pylist() for name in _ROW_KEY))
        for row_idx, (row_key, text) in enumerate(zip(row_keys, to_utf8_bytes(batch))):
            if row_key[0] != current_home:
                seen_keys, current_home = set(), row_key[0]
            if row_key in seen_keys:
                continue
            seen_keys.add(row_key)
            for position, line_key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if rule.covers(line_key):
                    row_indices.append(row_idx)
                    positions.append(position)
                    hashes.append(blake2b(line_key, digest_size=16).digest())
        home, doc_id, text_hash = (
            batch.select(_ROW_KEY).take(pa.array(row_indices, pa.int32())).columns
        )
        yield pa.record_batch(
            {
                "line_hash": pa.array(hashes, pa.binary()),
                "doc_id": doc_id,
                "position": pa.array(positions, pa.int32()),
                "home": home,
                "text_hash": text_hash,
            }
        )


def _classify_occurrences(
    rule: LineDedupRule, has_open_ends: bool, occurrences: Rows
) -> Rows:
    """Scan sorted occurrences and yield those to drop (True) or defer to a second pass (False).

    With `has_open_ends`, the first and last hash may continue in an adjacent partition, so their
    buffered occurrences are deferred. Only the first `least_documents` documents of a hash are
    buffered, since all later ones are dropped regardless.
    """
    buffered, is_first_hash = [], True
    for _, line_group in groupby(occurrences, itemgetter(0)):
        if buffered:
            yield from (
                _mark_pending(buffered)
                if is_first_hash and has_open_ends
                else _mark_dropped(rule, buffered)
            )
            buffered, is_first_hash = [], False
        for _, doc_group in groupby(line_group, itemgetter(1)):
            if len(buffered) < rule.least_documents:
                buffered.append(list(doc_group))
            else:
                yield from ((*occurrence, True) for occurrence in doc_group)
    yield from (
        _mark_pending(buffered) if has_open_ends else _mark_dropped(rule, buffered)
    )


def _mark_pending(doc_groups: list[list[tuple]]) -> Iterable[tuple]:
    return [
        (*occurrence, False) for doc_group in doc_groups for occurrence in doc_group
    ]


def _mark_dropped(
    rule: LineDedupRule, doc_groups: list[list[tuple]]
) -> Iterable[tuple]:
    if len(doc_groups) < rule.least_documents:
        return ()
    first_doc, *duplicates = doc_groups
    if rule.keep_once:
        get_position = itemgetter(2)
        duplicates.append(
            [row for row in first_doc if get_position(row) > get_position(first_doc[0])]
        )
    return [(*occurrence, True) for doc_group in duplicates for occurrence in doc_group]


def _encode_bitmaps(going: Rows) -> Rows:
    for row_key, dropped_lines in groupby(going, itemgetter(slice(len(_ROW_KEY)))):
        yield *row_key, keep_bitmap(position for *_, position in dropped_lines)


def _apply_bitmaps(
    shelf: PartitionStore,
    carried: Sequence[str],
    names: Sequence[str],
    batches: Batches,
) -> Batches:
    def get_lookup_keys(rows: pa.Table | pa.RecordBatch) -> Iterable[tuple]:
        return zip(rows["doc_id"].to_pylist(), rows["text_hash"].to_pylist())

    def index_bitmaps(messages: pa.Table) -> dict[tuple, bytes]:
        return dict(zip(get_lookup_keys(messages), messages["keep_bitmap"].to_pylist()))

    for batch, bitmaps_by_key in iter_partitions_with_messages(
        split_batches(batches), shelf, index_bitmaps
    ):
        bitmaps = [bitmaps_by_key.get(key, b"") for key in get_lookup_keys(batch)]
        original_lines = [text.split(b"\n") for text in to_utf8_bytes(batch)]
        kept_lines = list(map(kept_items, original_lines, bitmaps))
        result_cols = (
            pa.array(map(len, original_lines), pa.int64()),
            pa.array(
                (len(old) - len(new) for old, new in zip(original_lines, kept_lines)),
                pa.int64(),
            ),
            pa.array(bitmaps, pa.binary()),
            pa.array(map(b"\n".join, kept_lines), pa.binary()),
        )
        yield pa.record_batch([*batch.select(carried).columns, *result_cols], names)
