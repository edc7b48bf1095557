"""Pack documents into training sequences of several lengths using best-fit decreasing.

Only documents longer than the maximum sequence length are split (Ding et al., 2024). Chunks are
placed longest first, each into the open sequence with the tightest fit. If none has enough space, a
sequence of the most cost-effective length is opened. Finally, each sequence is resized to the
cheapest length that holds its contents (Friesen and Langston, 1986). Tasks pack hash-partitioned
shards of the chunks in parallel.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from oddsmill.session import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
CHUNKS_PER_SHARD = 20_000
_CHUNK_COLUMNS = ("doc_id", "doc_offset", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "capacity", "sequence_offset")


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: int = 64,
    model_width: int = 4096,
) -> dict[int, float]:
    """Return each sequence length's cost in tokens: fixed overhead, length and attention cost."""
    return {
        length: overhead + length + length**2 / (12 * model_width) for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_share: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign the tokens of `docs` (`doc_id`, `n_tokens`) to sequences of the lengths in `costs`.

    Each output row places `n_tokens` tokens, starting at `doc_offset` in document `doc_id`, at
    `sequence_offset` in sequence `sequence_id`, whose length is `capacity`. Every token is placed
    once per input row, including duplicate rows. Chunks of equal size are placed in doc_id order,
    nulls last. A document with a null, zero or negative length gets one row with zero tokens and a
    null sequence. Empty input returns no rows. The result is independent of input partitioning.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones.")
    max_length = max(costs)
    doc_length = greatest(col("n_tokens").cast("long"), lit(0))
    chunk_starts = sequence(lit(0), greatest(doc_length - 1, lit(0)), lit(max_length))
    chunks = materialize(
        docs.select(
            "doc_id",
            doc_length.alias("n_tokens"),
            explode(chunk_starts).alias("doc_offset"),
        )
        .withColumn(
            "n_tokens", least(col("n_tokens") - col("doc_offset"), lit(max_length))
        )
        .select(*_CHUNK_COLUMNS),
        "pieces",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("doc_offset", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        shard = shard.take(np.arange(len(shard)).repeat(shard["copies"].to_numpy()))
        bin_ids, offsets, capacities = best_fit(shard["n_tokens"].to_pylist(), costs)
        placement = (
            (shard["share"][0].as_py() << 32) + bin_ids,
            capacities[bin_ids],
            offsets,
        )
        return pa.table(
            [*shard.select(_CHUNK_COLUMNS).columns, *placement],
            [*_CHUNK_COLUMNS, *_PLACEMENT_COLUMNS],
        )

    empty_chunks = chunks.where(col("n_tokens") == 0).withColumns(
        dict.fromkeys(_PLACEMENT_COLUMNS, lit(None).cast("long"))
    )
    num_shards = max(1, math.ceil(chunks.count() / pieces_per_share))
    sharded = _assign_shards(chunks.where(col("n_tokens") > 0), num_shards)
    return (
        sharded.groupBy("share")
        .applyInArrow(pack_shard, empty_chunks.schema)
        .unionByName(empty_chunks)
    )


def _assign_shards(chunks: DataFrame, num_shards: int) -> DataFrame:
    """Return the number of `copies` of each distinct chunk assigned to each shard (`share`).

    The chunk's hash selects the shard for its first copy, and further copies are distributed
    round-robin from there. This avoids skew from heavily duplicated rows or very frequent ids.
    """
    base_shard = pmod(xxhash64(*_CHUNK_COLUMNS), lit(num_shards))
    salt = col("turn")
    return (
        chunks.groupBy(*_CHUNK_COLUMNS)
        .count()
        .withColumn(
            "turn", explode(sequence(lit(0), least("count", lit(num_shards)) - 1))
        )
        .select(
            *_CHUNK_COLUMNS,
            ((base_shard + salt) % num_shards).alias("share"),
            ceil((col("count") - salt) / num_shards).alias("copies"),
        )
    )


def fill_sequences(
    placements: DataFrame, encoded: DataFrame, padding_id: int
) -> DataFrame:
    """Build the sequences planned by `pack_sequences` from `encoded` (`doc_id`, `ids`).

    Each output row has a `sequence_id`, its `ids` padded to capacity, and its chunk offsets in
    `starts`. Rows that share a doc_id, including null, must be exact duplicates. Returns no rows if
    no tokens were placed. The query fails if a document has fewer tokens than were placed, or has
    extra tokens after a chunk shorter than its sequence, since such a chunk must be its last.
    """
    tokens = encoded.select(col("doc_id").alias("owner"), "ids").dropDuplicates(
        ["owner"]
    )
    start, size = (col(name).cast("int") for name in ("doc_offset", "n_tokens"))
    remaining = array_size("ids") - start - size
    is_valid = (remaining == 0) | ((remaining > 0) & (size == col("capacity")))
    error_message = format_string(
        "Document %s has not as many tokens as were placed.", "doc_id"
    )
    ids = when(is_valid, F.slice("ids", start + 1, size)).otherwise(
        raise_error(error_message)
    )
    chunk = struct("sequence_offset", ids.alias("ids"))
    padding = array_repeat(lit(padding_id), (col("capacity") - col("load")).cast("int"))
    return (
        placements.where(isnotnull("sequence_id"))
        .join(tokens, col("doc_id").eqNullSafe(col("owner")), "left")
        .groupBy("sequence_id", "capacity")
        .agg(
            sort_array(collect_list(chunk)).alias("pieces"),
            F.sum("n_tokens").alias("load"),
        )
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), padding).alias("ids"),
            col("pieces.sequence_offset").alias("starts"),
        )
    )


def best_fit(sizes: list[int], costs: Mapping[int, float]) -> tuple[np.ndarray, ...]:
    """Run best-fit bin packing and return each chunk's bin and offset, and each bin's capacity.

    A new bin gets the capacity with the lowest cost per token, given the tokens left to place.
    """
    loads, bin_ids, offsets = [], [], []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    remaining = sum(sizes)
    for size in sizes:
        if (best_idx := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_idx]
        else:
            _, free_space = min(
                (cost / min(c, remaining), c) for c, cost in costs.items() if c >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining -= size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    capacities = [
        min((cost, c) for c, cost in costs.items() if c >= load)[1] for load in loads
    ]
    return np.array(bin_ids), np.array(offsets), np.array(capacities)
