"""Test SimHash near-duplicate groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from oddsmill.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    make_documents_df,
    make_df,
    generate_text,
    read_stored_rows,
)

NORMALIZATION_TABLE = str.maketrans(
    "\t\n\x0b\x0c\rABCDEFGHIJKLMNOPQRSTUVWXYZ", "     abcdefghijklmnopqrstuvwxyz"
)


def reference_fingerprint(text: str | None) -> int:
    words = [
        word for word in (text or "").translate(NORMALIZATION_TABLE).split(" ") if word
    ]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_components(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset[int]]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components({value for _, value in fingerprints}, 3)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (i for i, value in rows_with_id if value in components[fp]),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_sample_documents_match_reference(spark, sample_dir):
    expected = reference_groups(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(queries.simhash_near_dedup(spark, sample_dir), expected)


def test_edge_case_rows_and_skewed_group(spark, tiny_slices):
    base_text = generate_text(1, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        "a B",
        "a\x1cb",
        generate_text(2, 70_000),
        "x y z " * 70_000,
    ]
    texts += [base_text] * 60 + [
        f"{base_text} {generate_text(seed, 6)}" for seed in range(60)
    ]
    rows = [
        *enumerate(texts, -3),
        (500, "twice"),
        (500, "twice"),
        (None, base_text),
        (None, "alone"),
    ]
    expected = reference_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows_equal(
        simhash.find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize("words", [1, 2, 3, 5])
@pytest.mark.parametrize(
    ("letters", "spaces"), [(1, 150_000), (70_000, 1), (65_535, 1)]
)
def test_shingles_span_long_words_and_whitespace_runs(words, letters, spaces):
    text = "".join(letter * letters + " " * spaces for letter in "ABCDE"[:words])
    assert int.from_bytes(
        simhash._simhash(text.encode(), 3), "little"
    ) == reference_fingerprint(text)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize(
    ("tile_size", "radius", "parts"), [(8192, 3, 1), (4, 3, 4), (64, 5, 2)]
)
def test_tiling_preserves_connected_components(spark, tile_size, radius, parts):
    rng = random.Random(radius)
    fingerprints = {0, 7, 2**64 - 1, 2**64 - 8}
    for _ in range(200):
        value = rng.getrandbits(64)
        for _ in range(5):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(value)
    assert simhash._choose_num_parts(len(fingerprints), tile_size) == parts
    signed_fingerprints = (
        np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges_df = simhash.find_fingerprint_edges(
        make_df(spark, zip(signed_fingerprints), fingerprint=pa.int64()),
        radius,
        tile_size,
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert find_connected_components(fingerprints, edges) == reference_components(
        fingerprints, radius
    )


def test_neighbor_cell_offsets_are_limited_to_radius():
    assert list(simhash._neighbor_cell_offsets(parts=1, base=100, radius=3)) == [
        -3,
        -2,
        -1,
        0,
        1,
        2,
        3,
    ]
    assert sorted(simhash._neighbor_cell_offsets(parts=2, base=100, radius=1)) == [
        -100,
        -1,
        0,
        1,
        100,
    ]


def test_dense_tile_reduces_to_spanning_tree():
    tile = np.arange(1024, dtype=np.uint64)
    assert simhash._spanning_forest(simhash._find_close_pairs(tile, tile, 3)).shape == (
        2,
        1023,
    )
