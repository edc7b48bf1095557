"""Test fingerprint-based exact deduplication against a group-by reference implementation."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmill.llm import exact_dedup, golomb, queries
from oddsmill.llm.shelf import PartitionStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    make_documents_df,
    generate_text,
)


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        text = text or ""
        groups[re.sub("[ \t-\r]", "", text)].append(
            (-len(text), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            hashlib.sha256(normalized.encode()).hexdigest(),
        )
        for normalized, group in groups.items()
        for *_, keep_id in [min(group)]
        for *_, doc_id in group
    ]


def test_sample_documents_match_sql(spark, sample_dir, assert_matches_sql):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), queries.EXACT_DUPLICATES_SQL
    )


@pytest.mark.parametrize("spare_bits", [10, -6], ids=["few_collisions", "all_collide"])
def test_edge_cases_and_hot_key_match_reference(spark, tiny_slices, spare_bits):
    long_text = generate_text(0, 1_200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "😀漢字",
        "a b",
        "ab",
        "a b",
        "a\tb",
        "Ab",
        long_text,
        long_text + "\n",
        long_text + ".",
    ]
    texts += ["hot" + " " * (i % 3) for i in range(200)] + [
        generate_text(i, 9) for i in range(100)
    ]
    rows = [
        *enumerate(texts),
        (900, "twice"),
        (900, "twice"),
        (None, "a\nb"),
        (None, "alone"),
    ]
    actual = exact_dedup.exact_duplicates(make_documents_df(spark, rows), spare_bits)
    assert_rows_equal(actual, reference_exact_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_only_duplicate_candidates_are_verified(spark, monkeypatch):
    verify_inputs = []
    original_verify = exact_dedup._verify
    monkeypatch.setattr(
        exact_dedup,
        "_verify",
        lambda df: verify_inputs.append(df) or original_verify(df),
    )
    rows = [
        *enumerate(generate_text(seed, 9) for seed in range(300)),
        (300, generate_text(7, 9)),
    ]
    exact_dedup.exact_duplicates(
        make_documents_df(spark, rows).coalesce(1), spare_bits=20
    )
    assert_rows_equal(verify_inputs[0].select("doc_id"), [(7,), (300,)])


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    candidates = spark.createDataFrame(
        [(1, 1, b"d", b"a"), (2, 1, b"d", b"b"), (3, 2, b"d", b"a")],
        "doc_id long, n_chars int, digest binary, suspect binary",
    )
    assert_rows_equal(
        exact_dedup._verify(candidates).drop("digest"),
        [(1, 3, 2), (2, 2, 1), (3, 3, 2)],
    )


def test_row_without_screening_response_is_a_duplicate_candidate(tmp_path):
    response_store = PartitionStore(
        str(tmp_path), "sender", pa.schema({"message": pa.binary()})
    )
    batch = pa.record_batch({"doc_id": [1], "text": ["a b"]})
    (screened,) = exact_dedup._screen_duplicate_candidates(
        20, response_store, 0, [batch]
    )
    assert screened["suspect"].to_pylist() == [b"ab"]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 3), min_size=1))
def test_golomb_round_trip(values):
    assert golomb.decode(golomb.encode(np.sort(values))).tolist() == sorted(values)


def test_golomb_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 12, size=10_000))
    assert 8 * len(golomb.encode(values)) < 14 * len(values)
