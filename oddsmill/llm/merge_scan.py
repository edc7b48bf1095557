"""Sparse suffix arrays and the merge scan that finds long matches in them.

An entry is the suffix starting at an anchor. It represents the anchor's stretch: the span of text
covered by all windows with that anchor. Entries are sorted by their leading bytes (the prefix) and
then by the stretch's BLAKE2b digest, so adjacent entries in a merge can be related in two ways:

- Match: they have the same stretch, which is at least one window long. Only one entry is kept.
- Fork: they share the prefix but their stretches diverge, so they may or may not share a window.
  The scan emits the new entries and their existing partners for byte-level match extension.

An array holds up to `WINDOW_CAPACITY` entries per prefix. The rest are spilled: they are extended
like any other fork and remain listed with their batch, so a very common passage skews no shard.
"""

from collections.abc import Iterator, Sequence
from enum import IntEnum
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from oddsmill.llm.addresses import MAX_BATCH_BYTES, positions_to_addresses, merge_spans
from oddsmill.llm.anchors import AnchorConfig
from oddsmill.llm.batches import (
    Batches,
    binary_array,
    concatenate_texts,
    flatten_binary_array,
    is_run_start,
    split_batches,
    to_utf8_bytes,
)

WINDOW_CAPACITY = 64
# Digests are compared only among entries whose prefixes are equal byte for byte.
DIGEST_BYTES = 12
# A stretch is `size` bytes long and starts `lead` bytes before its anchor's `address`.
ROW_SCHEMA = pa.schema(
    {
        "kind": pa.int8(),
        "prefix": pa.binary(),
        "digest": pa.binary(),
        "address": pa.int64(),
        "lead": pa.int32(),
        "size": pa.int32(),
    }
)

_ENTRIES_PER_RUN = 1 << 18
# Two entries are enough for a shard to detect a fork, so a sorted run emits at most two per prefix.
_RUN_WINDOW_CAPACITY = 2


class RowKind(IntEnum):
    """Record type of a row in `ROW_SCHEMA`."""

    ENTRY = 0
    MATCH = 1
    FORK = 2
    SPILLED_FORK = 3
    PARTNER = 4


class Entries(NamedTuple):
    """Suffix array entries in columnar form. Each `key` is the prefix followed by the digest."""

    key: np.ndarray
    address: np.ndarray
    lead: np.ndarray
    size: np.ndarray

    @classmethod
    def join(cls, parts: Sequence["Entries"]) -> "Entries":
        """Concatenate the parts in order."""
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def from_rows(cls, rows: pa.Table, prefix_bytes: int) -> "Entries":
        """Build entries from the `ENTRY` rows of a table, ignoring other row kinds."""
        rows = rows.filter(pc.field("kind") == RowKind.ENTRY.value)
        prefixes, digests = (
            flatten_binary_array(rows[c].combine_chunks())[0]
            for c in ("prefix", "digest")
        )
        keys = _build_sort_keys(prefixes.reshape(-1, prefix_bytes), digests)
        return cls(keys, *(rows[name].to_numpy() for name in cls._fields[1:]))

    @property
    def prefix(self) -> np.ndarray:
        """The leading bytes of each suffix."""
        return self.key.astype(f"S{self.key.itemsize - DIGEST_BYTES}")

    def take(self, selector: np.ndarray) -> "Entries":
        """Select entries by index array or boolean mask."""
        return Entries(*(column[selector] for column in self))

    def as_rows(self, kind: RowKind) -> pa.RecordBatch:
        """Convert to rows of `kind`. Only `ENTRY` rows stay in an array and need the digest."""
        columns = {"address": self.address, "lead": self.lead, "size": self.size}
        keys = self.key.view(np.uint8).reshape(-1, self.key.itemsize)
        if kind == RowKind.ENTRY:
            columns["digest"] = _matrix_to_binary_array(keys[:, -DIGEST_BYTES:])
        return _rows(
            kind, prefix=_matrix_to_binary_array(keys[:, :-DIGEST_BYTES]), **columns
        )

    def as_matches(self) -> pa.RecordBatch:
        """Merge overlapping stretches and return the resulting spans as `MATCH` rows."""
        starts = self.address - self.lead
        order = np.argsort(starts)
        starts, stops = merge_spans(
            starts[order], (starts + self.size)[order], least_overlap=1
        )
        return _rows(
            RowKind.MATCH,
            address=starts,
            lead=np.zeros_like(starts),
            size=stops - starts,
        )


class ScanResult(NamedTuple):
    """The merged suffix array and the matches, forks, spills and partners found by the scan."""

    array: Entries
    matches: Entries
    forks: Entries
    spilled: Entries
    partners: Entries


def merge_scan(
    new_entries: Entries,
    retained_levels: Sequence[Entries] = (),
    compacted_levels: Sequence[Entries] = (),
    room: int = WINDOW_CAPACITY,
) -> ScanResult:
    """Scan new entries against all levels and merge them with `compacted_levels` into one array.

    Stretches are unique across levels, so every match and fork found involves a new entry.
    """
    merged = Entries.join([*retained_levels, *compacted_levels, new_entries])
    # The stable sort detects the presorted runs and only merges them. Older entries come first.
    source_idx = np.argsort(merged.key, kind="stable")
    merged, is_new = merged.take(source_idx), source_idx >= len(source_idx) - len(
        new_entries.key
    )
    is_first = is_run_start(merged.key)
    is_last = np.roll(is_first, -1)
    matches = merged.take(~(is_first & is_last))
    in_new_entries = is_new[is_last]
    distinct, source_idx, is_new = (
        merged.take(is_first),
        source_idx[is_first],
        is_new[is_first],
    )

    is_group_start = is_run_start(distinct.prefix)
    group_ids = np.cumsum(is_group_start) - 1
    group_size, num_new, num_incoming = (
        np.bincount(group_ids, weights)[group_ids]
        for weights in (None, is_new, in_new_entries)
    )
    # A run that reached its per-prefix capacity may have spilled forks, which also need partners.
    is_forked = (group_size > 1) & (
        (num_new > 0) | (num_incoming >= _RUN_WINDOW_CAPACITY)
    )
    new_rank = np.cumsum(is_new) - is_new
    is_spilled = is_new & (
        group_size - num_new + new_rank - new_rank[is_group_start][group_ids] >= room
    )
    in_retained_level = source_idx < sum(len(level.key) for level in retained_levels)
    return ScanResult(
        array=distinct.take(~in_retained_level & ~is_spilled),
        matches=matches,
        forks=distinct.take(is_forked & is_new & ~is_spilled),
        spilled=distinct.take(is_spilled),
        partners=distinct.take(is_forked & ~is_new),
    )


def sorted_runs(anchoring: AnchorConfig, texts: Batches) -> Batches:
    """Yield the entries of stored texts as sorted runs, with each run's matches and spills."""
    for run in _gather(_generate_entries(anchoring, texts)):
        scan = merge_scan(run, room=_RUN_WINDOW_CAPACITY)
        yield scan.array.as_rows(RowKind.ENTRY)
        yield scan.matches.as_matches()
        yield scan.spilled.as_rows(RowKind.SPILLED_FORK)


def scan_shard(
    rows: pa.Table,
    retained_levels: Sequence[Entries],
    compacted_levels: Sequence[Entries],
    prefix_bytes: int,
) -> pa.Table:
    """Merge a shard's part of the runs and levels, returning its new array and scan results."""
    scan = merge_scan(
        Entries.from_rows(rows, prefix_bytes), retained_levels, compacted_levels
    )
    shard_results = [
        scan.array.as_rows(RowKind.ENTRY),
        scan.matches.as_matches(),
        scan.forks.as_rows(RowKind.FORK),
        scan.spilled.as_rows(RowKind.SPILLED_FORK),
        scan.partners.as_rows(RowKind.PARTNER),
    ]
    run_results = (
        rows.select(ROW_SCHEMA.names)
        .filter(pc.field("kind") != RowKind.ENTRY.value)
        .cast(ROW_SCHEMA)
    )
    return pa.concat_tables([pa.Table.from_batches(shard_results), run_results])


def _generate_entries(anchoring: AnchorConfig, texts: Batches) -> Iterator[Entries]:
    for batch in split_batches(texts, MAX_BATCH_BYTES):
        data, offsets = concatenate_texts(to_utf8_bytes(batch))
        stretches, raw_bytes = anchoring.stretches(data, offsets), data.tobytes()
        for start in range(0, len(stretches.anchor), _ENTRIES_PER_RUN):
            anchor, first, last = stretches.take(slice(start, start + _ENTRIES_PER_RUN))
            stop = last + anchoring.match_bytes
            digests = b"".join(
                blake2b(raw_bytes[a:b], digest_size=DIGEST_BYTES).digest()
                for a, b in zip(first.tolist(), stop.tolist())
            )
            prefixes = sliding_window_view(data, anchoring.prefix_bytes)[anchor]
            keys = _build_sort_keys(prefixes, np.frombuffer(digests, np.uint8))
            yield Entries(
                keys,
                positions_to_addresses(batch, offsets, anchor),
                anchor - first,
                stop - first,
            )


def _gather(parts: Iterator[Entries]) -> Iterator[Entries]:
    buffered, count = [], 0
    for part in parts:
        buffered.append(part)
        if (count := count + len(part.key)) >= _ENTRIES_PER_RUN:
            yield Entries.join(buffered)
            buffered, count = [], 0
    if buffered:
        yield Entries.join(buffered)


def _build_sort_keys(prefixes: np.ndarray, digests: np.ndarray) -> np.ndarray:
    keys = np.hstack([prefixes, digests.reshape(-1, DIGEST_BYTES)])
    return keys.ravel().view(f"S{keys.shape[1]}")


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix.flatten(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _rows(kind: RowKind, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    num_rows = len(columns["address"])
    columns["kind"] = np.full(num_rows, kind.value)
    all_columns = {
        name: columns.get(name, pa.nulls(num_rows)) for name in ROW_SCHEMA.names
    }
    return pa.record_batch(all_columns).cast(ROW_SCHEMA)
