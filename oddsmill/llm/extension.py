"""Extend the short matches from a merge scan by comparing bytes to find where long repeats end.

Forks are partial matches: segments that agree at their anchors but differ elsewhere. Each segment
is compared byte by byte with those that share its core, the bytes common to all of its windows.
Only these segments are shuffled, and only matches involving a new (`fresh`) segment are reported.
"""

import math
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, when, xxhash64

from oddsmill.llm.addresses import (
    SPAN,
    positions_to_addresses,
    partition_by_block,
    iter_batches_with_messages,
)
from oddsmill.llm.anchors import AnchorConfig, Stretches
from oddsmill.llm.batches import (
    Batches,
    binary_array,
    concatenate_texts,
    flatten_binary_array,
    is_run_start,
    split_batches,
    to_utf8_bytes,
)
from oddsmill.llm.shelf import PartitionStore, write_scratch_store
from oddsmill.operators.frames import union_by_name
from oddsmill.operators.skew import join_bounded_lookup, find_skewed_keys
from oddsmill.session import materialize

_SEGMENTS_PER_BATCH = 1 << 14
_MIN_SLICE_SEGMENTS = 512
# `lead` is the number of bytes before the segment's anchor. Among identical segments in a batch,
# only one keeps its `text`, and all are flagged `repeated` if any of them is new.
_SEGMENT_SCHEMA = (
    "address long, size long, lead long, fresh boolean, repeated boolean, text binary"
)


def extend_forks(
    forks_df: DataFrame, texts_df: DataFrame, anchoring: AnchorConfig
) -> DataFrame:
    """Return the `address` and `size` of spans covering the windows shared with a new segment.

    `forks_df` identifies segments of the stored `texts_df` by anchor `address`, `lead`, `size` and
    `fresh`. Duplicate entries count once. Blocks without a fork are not read.
    """
    wanted = write_scratch_store(
        partition_by_block(forks_df.select("address", "lead", "size", "fresh")),
        "block",
        "forks",
    )
    segments_df = (
        texts_df.where(col("block").isin(wanted.keys(texts_df.sparkSession)))
        .select("address", "n_bytes", "text")
        .mapInArrow(partial(_read_segments, anchoring, wanted), _SEGMENT_SCHEMA)
    )
    keyed_df = _split_frequent_cores(segments_df, anchoring)
    spans_df = (
        keyed_df.where(col("core").isNotNull())
        .select("core", "address", "lead", "fresh", "text")
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(partial(_find_repeated_spans, anchoring), SPAN)
    )
    return spans_df.unionByName(keyed_df.where("repeated").select("address", "size"))


def _read_segments(
    anchoring: AnchorConfig, wanted: PartitionStore, batches: Batches
) -> Batches:
    for batch, messages in iter_batches_with_messages(wanted, batches):
        if not len(messages):
            continue
        address, lead, size, is_new = (column.to_numpy() for column in messages.columns)
        run_starts = np.flatnonzero(is_run_start(address))
        anchor = address[run_starts] - batch["address"][0].as_py()
        first = anchor - lead[run_starts]
        segments = Stretches(
            anchor, first, first + size[run_starts] - anchoring.match_bytes
        )
        is_new = np.logical_or.reduceat(is_new, run_starts)
        yield from _build_segment_batches(
            anchoring, batch, *concatenate_texts(to_utf8_bytes(batch)), segments, is_new
        )


def _build_segment_batches(
    anchoring: AnchorConfig,
    batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    segments: Stretches,
    is_new: np.ndarray,
) -> Batches:
    raw_bytes = data.tobytes()
    for start in range(0, len(is_new), _SEGMENTS_PER_BATCH):
        batch_slice = slice(start, start + _SEGMENTS_PER_BATCH)
        anchor, first, last = segments.take(batch_slice)
        stop = last + anchoring.match_bytes
        texts = [raw_bytes[lo:hi] for lo, hi in zip(first.tolist(), stop.tolist())]
        codes = pa.array(texts).dictionary_encode().indices.to_numpy()
        is_first = is_run_start(np.maximum.accumulate(codes))
        is_repeated = _has_new_duplicate(codes, is_new[batch_slice])
        columns = {
            "address": positions_to_addresses(batch, offsets, first),
            "size": stop - first,
            "lead": anchor - first,
            "fresh": is_new[batch_slice] | is_repeated,
            "repeated": is_repeated,
            "text": pa.array(texts, mask=~is_first),
        }
        yield pa.record_batch(columns).filter(is_first | is_repeated)


def _has_new_duplicate(codes: np.ndarray, is_new: np.ndarray) -> np.ndarray:
    """Return a mask of codes that occur more than once, with at least one new occurrence."""
    return ((np.bincount(codes) > 1) & (np.bincount(codes, is_new) > 0))[codes]


def _split_frequent_cores(segments_df: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Return segments covering the same windows, with `core` set on those still to be compared.

    A skewed core is salted across several tasks, which split its segments into narrower ones.
    These have longer cores that include the differing context. Eventually a core is a full window,
    and each further pass deduplicates it to one row per task.
    """
    result_dfs, num_positions = [], anchoring.places
    for width, next_width in pairwise(
        chain([num_positions, math.isqrt(num_positions)], repeat(1))
    ):
        keyed_df = materialize(
            segments_df.withColumn("core", _core_hash(anchoring, width)), "stretches"
        )
        skewed_keys_df = find_skewed_keys(
            keyed_df.where(col("core").isNotNull()), ["core"], _MIN_SLICE_SEGMENTS
        )
        if skewed_keys_df is None:
            return union_by_name(*result_dfs, keyed_df)
        flagged_df = join_bounded_lookup(keyed_df, skewed_keys_df, xxhash64("core"))
        is_skewed = col("_lanes").isNotNull()
        result_dfs.append(
            flagged_df.withColumn("core", when(~is_skewed, col("core"))).drop("_lanes")
        )
        segments_df = (
            flagged_df.where(is_skewed)
            .repartition("core", pmod(F.hash("address"), "_lanes"))
            .sortWithinPartitions("core")
            .select("address", "lead", "fresh", "text")
            .mapInArrow(partial(_split_by_band, anchoring, next_width), _SEGMENT_SCHEMA)
        )


def _core_hash(anchoring: AnchorConfig, width: int) -> Column:
    """Hash the bytes shared by all windows whose anchor lies in one band of `width` positions."""
    min_offset = col("lead") - col("lead") % width
    max_offset = least(min_offset + width, lit(anchoring.places)) - 1
    start = col("lead") - min_offset + 1
    size = anchoring.match_bytes - (max_offset - min_offset)
    core_bytes = col("text").substr(start.cast("int"), size.cast("int"))
    return when(col("text").isNotNull(), xxhash64(core_bytes, min_offset))


def _split_by_band(anchoring: AnchorConfig, width: int, batches: Batches) -> Batches:
    """Split segments wherever the anchor's offset within the window crosses a band boundary."""
    for batch in split_batches(batches):
        data, offsets = flatten_binary_array(batch["text"])
        first = offsets[:-1, None]
        last = offsets[1:, None] - anchoring.match_bytes
        anchor = first + batch["lead"].to_numpy()[:, None]
        band_ends = anchor - np.arange(0, anchoring.places, width)
        first = np.maximum(first, band_ends - width + 1)
        last = np.minimum(last, band_ends)
        subsegments = Stretches(
            np.broadcast_to(anchor, band_ends.shape), first, last
        ).take(first <= last)
        is_new = (
            batch["fresh"]
            .to_numpy(zero_copy_only=False)
            .repeat((first <= last).sum(axis=1))
        )
        yield from _build_segment_batches(
            anchoring, batch, data, offsets, subsegments, is_new
        )


def _rebatch_by_core(batches: Batches) -> Batches:
    """Rebatch rows sorted by core so that no core spans multiple batches."""
    pending = []
    for batch in split_batches(batches, 1 << 20):
        cores = batch["core"].to_numpy()
        if last_core_start := int(cores.searchsorted(cores[-1])):
            yield pa.concat_batches([*pending, batch[:last_core_start]])
            pending = []
        pending.append(batch[last_core_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_repeated_spans(anchoring: AnchorConfig, batches: Batches) -> Batches:
    """Yield each segment's span from its first to its last window in a match involving new data."""
    width = anchoring.match_bytes
    for batch in _rebatch_by_core(batches):
        data, offsets = flatten_binary_array(batch["text"])
        leads = batch["lead"].to_numpy()
        last_window_start = np.diff(offsets) - width
        is_new = batch["fresh"].to_numpy(zero_copy_only=False)
        has_candidate = _has_new_duplicate(
            np.cumsum(is_run_start(batch["core"].to_numpy())), is_new
        )
        first_match, last_match = np.full((2, len(batch)), -1)
        for anchor_offset in range(anchoring.places):
            candidate_idx = np.flatnonzero(
                has_candidate
                & (anchor_offset <= leads)
                & (leads - anchor_offset <= last_window_start)
            )
            windows = sliding_window_view(data, width)[
                offsets[candidate_idx] + leads[candidate_idx] - anchor_offset
            ]
            window_array = binary_array(
                windows.ravel(), np.arange(len(candidate_idx) + 1) * width
            )
            codes = window_array.dictionary_encode().indices.to_numpy()
            match_idx = candidate_idx[_has_new_duplicate(codes, is_new[candidate_idx])]
            first_match[match_idx] = leads[match_idx] - anchor_offset
            last_match[match_idx] = np.maximum(
                last_match[match_idx], first_match[match_idx]
            )
        spans = {
            "address": batch["address"].to_numpy() + first_match,
            "size": last_match - first_match + width,
        }
        yield pa.record_batch(spans).filter(first_match >= 0)
