"""Assign a global address to every byte of stored text, and map addresses back to texts.

An address combines a block ID (the texts written by one task) with a byte offset in that block.
Rows keyed by address are routed to their blocks through a `PartitionStore`, so the texts are never
shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, struct
from pyspark.sql.types import StructType

from oddsmill.llm.batches import (
    Batches,
    sizes_to_offsets,
    is_run_start,
    select_texts,
    split_batches,
)
from oddsmill.llm.shelf import PartitionStore

POSITION_BITS = 38
MAX_BATCH_BYTES = 1 << 22
SPAN = "address long, size long"


def with_addresses(
    docs: DataFrame, keep_cols: Sequence[str], first_block: int
) -> DataFrame:
    """Return `kept` (a struct of `keep_cols`), `text`, `n_bytes`, `block` and `address`.

    Addresses depend on partitioning, so they are stable only once the result is written.
    """
    texts_df = select_texts(docs, keep_cols).select(
        struct(*keep_cols).alias("kept"), "text"
    )

    def assign_addresses(batches: Batches) -> Batches:
        block = first_block + TaskContext.get().partitionId()
        position = 0
        for batch in split_batches(batches, MAX_BATCH_BYTES):
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            )
            offsets = position + sizes_to_offsets(sizes)
            if (position := offsets[-1]) >> POSITION_BITS or block >> (
                63 - POSITION_BITS
            ):
                raise OverflowError(
                    "The partitions are too large or too many to address."
                )
            new_cols = [
                sizes,
                np.full(len(batch), block),
                (block << POSITION_BITS) + offsets[:-1],
            ]
            yield pa.record_batch([*batch.columns, *new_cols], schema.names)

    address_schema = StructType.fromDDL("n_bytes long, block long, address long")
    schema = StructType([*texts_df.schema, *address_schema])
    return texts_df.mapInArrow(assign_addresses, schema)


def positions_to_addresses(
    batch: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Convert byte positions in a batch's concatenated texts to global addresses."""
    row_idx = np.searchsorted(offsets, positions, "right") - 1
    return batch["address"].to_numpy()[row_idx] + positions - offsets[row_idx]


def partition_by_block(df: DataFrame) -> DataFrame:
    """Derive `block` from `address`, then repartition and sort for a `PartitionStore`."""
    with_block_df = df.withColumn("block", shiftright("address", POSITION_BITS))
    return with_block_df.repartition("block").sortWithinPartitions("block", "address")


def iter_batches_with_messages(
    store: PartitionStore, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    """Yield each batch of contiguous texts with the sorted `store` rows in its address range."""
    fetch_block = lru_cache(1)(
        lambda block: store.fetch(block).sort_by("address").combine_chunks()
    )
    for batch in split_batches(batches, MAX_BATCH_BYTES):
        begins = batch["address"].to_numpy()
        ends = begins + batch["n_bytes"].to_numpy()
        run_starts = np.flatnonzero(begins != np.r_[-1, ends[:-1]])
        for start, stop in zip(run_starts, [*run_starts[1:], len(batch)]):
            messages = fetch_block(begins[start] >> POSITION_BITS)
            low, high = (
                messages["address"]
                .to_numpy()
                .searchsorted([begins[start], ends[stop - 1]])
            )
            yield batch[start:stop], messages[low:high]


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, least_overlap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans that overlap by at least `least_overlap`. Input must be sorted by start.

    Spans from adjacent texts can touch but never overlap, so `least_overlap=1` keeps them separate.
    """
    running_max_stop = np.maximum.accumulate(stops)
    is_new_span = starts + least_overlap > np.r_[-1, running_max_stop][:-1]
    return starts[is_new_span], running_max_stop[np.roll(is_new_span, -1)]
