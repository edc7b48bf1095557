"""Near-duplicate detection with SimHash (Charikar, 2002), by comparing tiles of fingerprints.

Flipping a bit changes the popcount by one. Fingerprints are therefore bucketed into cells by
popcount, cells are split into tiles, and two tiles are compared only if their popcounts differ by
at most the Hamming radius. For larger corpora, the fingerprint is split into several parts and the
per-part popcount differences are summed. This prunes more tile pairs and still misses no edge.

Adjacent tiles are grouped into blocks, and work is partitioned by block pair. A tile is shuffled
once to each pair that needs it, so the comparisons of a tile with many candidates are spread across
tasks.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import (
    batched,
    combinations_with_replacement,
    groupby,
    pairwise,
    product,
    repeat,
)
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    explode,
    format_string,
    greatest,
    least,
    lit,
)

from oddsmill.llm.batches import MIN_SLICE_ROWS, Batches, map_texts, is_run_start
from oddsmill.llm.row_streams import Rows, map_rows
from oddsmill.operators.components import connected_components
from oddsmill.operators.frames import get_shuffle_partitions
from oddsmill.operators.skew import salted_join
from oddsmill.session import materialize

SEED = 42
TILE_SIZE = 8192
# A block ends at either limit: its fingerprint count (in full tiles) or its number of tiles.
_FULL_TILES_PER_BLOCK = 4
_MAX_TILES_PER_BLOCK = 256
# Cells are subdivided only while a typical cell fills at least this fraction of a tile.
_MIN_FILL_RATIO = 1 / 16
_MAX_PARTS = 12
_PAIRS_PER_STRIP = 1 << 16
# A segment of this size has few enough words for the per-bit counts to fit in uint16.
_SEGMENT_BYTES = 1 << 16
_REST_OF_WORD = re.compile(rb"\S*")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for every row.

    Fingerprints within Hamming distance `radius` are connected, and `component_id` is the smallest
    doc_id in the connected component. Null and blank texts have fingerprint zero and are matched
    like any other. Texts are never truncated, and duplicate rows are preserved. A row with a null
    doc_id can connect other rows but never supplies the component id. Empty input gives no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    edge_cols = [col(name).cast("string") for name in ("node", "other")]
    edges = materialize(
        find_fingerprint_edges(distinct, radius, tile_size).select(*edge_cols), "links"
    )
    components = connected_components(edges).select(
        col("node").cast("long").alias("fingerprint"),
        col("component").cast("long").alias("component"),
    )
    members = materialize(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        ),
        "members",
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    skew_join = partial(salted_join, least_rows=MIN_SLICE_ROWS)
    labelled = skew_join(members, component_ids, ["component"], salt="fingerprint")
    return skew_join(fingerprints, labelled, ["fingerprint"], salt="doc_id").select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, its 64-bit SimHash stored as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles. A text shorter than `shingle_words` is a single shingle.
    """

    def hash_batch(texts: list[bytes]) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in texts), np.int64
            )
        ]

    return map_texts(docs, hash_batch, "fingerprint long")


def _shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield the text's shingles one segment at a time, to bound memory use on long texts."""
    words, start, is_short = [], 0, True
    while start < len(text):
        stop = _REST_OF_WORD.match(text, start + _SEGMENT_BYTES).end()
        words = (
            words[max(len(words) - size + 1, 0) :] + text[start:stop].lower().split()
        )
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
        start = stop
        is_short = is_short and len(words) < size
    if is_short and words:
        yield [b" ".join(words)]


def _simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def find_fingerprint_edges(
    distinct: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connectivity as all pairs within `radius`.

    Each tile pair emits only a spanning forest, so a dense cluster never yields all of its pairs.
    """
    parts = _choose_num_parts(distinct.count(), tile_size)
    base = math.ceil(64 / parts) + 2 * radius + 1
    tiles = materialize(
        distinct.select(_cell_id(parts, base).alias("cell"), "fingerprint")
        .repartitionByRange("cell", "fingerprint")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(
            partial(_split_into_tiles, tile_size), "block long, cell long, tile binary"
        ),
        "tiles",
    )
    cell_offsets = np.fromiter(_neighbor_cell_offsets(parts, base, radius), np.int64)
    candidate_blocks = (
        tiles.select("block", "cell", explode(lit(cell_offsets)).alias("step"))
        .groupBy((col("cell") + col("step")).alias("cell"))
        .agg(collect_set("block").alias("partners"))
    )
    replicated = salted_join(
        tiles, candidate_blocks, ["cell"], salt="block", least_rows=MIN_SLICE_ROWS
    )
    replicated = replicated.select(
        "block", "cell", "tile", explode("partners").alias("partner")
    )
    pair_key = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    # Tiles are small but expensive to compare, so fix the partition count to stop Spark from
    # coalescing partitions by size.
    tiles_by_pair = (
        replicated.select(*pair_key, "block", "cell", "tile")
        .repartition(get_shuffle_partitions(distinct), "low", "high")
        .sortWithinPartitions("low", "high", "block")
    )
    compare = partial(_compare_blocks, frozenset(cell_offsets.tolist()), radius)
    return map_rows(tiles_by_pair, compare, "node long, other long")


def _choose_num_parts(num_fingerprints: int, tile_size: int) -> int:
    """Maximise parts while cells stay well filled. An n-bit popcount has ~sqrt(pi * n) values."""
    num_cells = {
        parts: (math.pi * 64 / parts) ** (parts / 2)
        for parts in range(1, _MAX_PARTS + 1)
    }
    return max(
        (
            p
            for p in num_cells
            if num_fingerprints / num_cells[p] >= tile_size * _MIN_FILL_RATIO
        ),
        default=1,
    )


def _cell_id(parts: int, base: int) -> Column:
    """Encode the popcounts of the fingerprint's parts as the digits of one number in `base`."""
    masks = np.array(
        [sum(1 << bit for bit in range(p, 64, parts)) for p in range(parts)], "u8"
    )
    return sum(
        bit_count(col("fingerprint").bitwiseAND(lit(mask))).cast("long")
        * base**position
        for position, mask in enumerate(masks.view(np.int64).tolist())
    )


def _neighbor_cell_offsets(parts: int, base: int, radius: int) -> Iterator[int]:
    """Yield the id offset of every cell whose popcounts are within L1 distance `radius`."""
    if not parts:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        for higher_digits in _neighbor_cell_offsets(
            parts - 1, base, radius - abs(delta)
        ):
            yield higher_digits * base + delta


def _split_into_tiles(tile_size: int, batches: Batches) -> Batches:
    """Split sorted fingerprints into tiles and blocks. A block's id is its first fingerprint."""
    block_id, sizes = None, []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        tiles = []
        for start, stop in pairwise([*np.flatnonzero(is_run_start(cells)), len(cells)]):
            for tile in batched(fingerprints[start:stop], tile_size):
                is_full = sum(sizes) >= _FULL_TILES_PER_BLOCK * tile_size
                if block_id is None or is_full or len(sizes) == _MAX_TILES_PER_BLOCK:
                    block_id, sizes = tile[0], []
                sizes.append(len(tile))
                tiles.append((block_id, cells[start], np.array(tile).tobytes()))
        yield pa.record_batch(list(zip(*tiles)), ["block", "cell", "tile"])


def _compare_blocks(steps: frozenset[int], radius: int, tiles: Rows) -> Rows:
    for (low, high), pair_rows in groupby(tiles, itemgetter(0, 1)):
        blocks = [
            [(cell, np.frombuffer(tile, np.uint64)) for *_, cell, tile in block_rows]
            for _, block_rows in groupby(pair_rows, itemgetter(2))
        ]
        pairs = (
            combinations_with_replacement(blocks[0], 2)
            if low == high
            else product(*blocks)
        )
        for (left_cell, left), (right_cell, right) in pairs:
            if (
                left_cell - right_cell in steps
                and (matches := _find_close_pairs(left, right, radius)).size
            ):
                yield from zip(*_spanning_forest(matches).view(np.int64).tolist())


def _find_close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a 2 x N array of the pairs within `radius`, comparing in CPU-cache-sized strips."""
    strip_rows = max(1, _PAIRS_PER_STRIP // len(right))
    flat_indices = [
        np.flatnonzero(
            np.bitwise_count(left[start : start + strip_rows, None] ^ right) <= radius
        )
        + start * len(right)
        for start in range(0, len(left), strip_rows)
    ]
    rows, columns = np.divmod(np.concatenate(flat_indices), len(right))
    return np.stack([left[rows], right[columns]])


def _spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        edges = parent[edges]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]].copy()
