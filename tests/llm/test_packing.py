"""Test sequence packing against a naive best-fit reference and check packing invariants."""

from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmill.llm import queries
from oddsmill.llm.packing import (
    SEQUENCE_LENGTHS,
    best_fit,
    fill_sequences,
    pack_sequences,
)
from tests.llm.corpus import assert_rows_equal, make_df

COSTS = {4: 6, 8: 9, 16: 20}


def make_lengths_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), n_tokens=pa.int64())


def assert_valid_packing(chunks: list, lengths: list[tuple], capacities) -> float:
    """Assert that every token is packed once and each sequence has the smallest capacity that fits.

    Return the fraction of the total capacity that is filled.
    """
    max_capacity = max(capacities)
    assert Counter(
        (chunk.doc_id, chunk.doc_offset, chunk.n_tokens) for chunk in chunks
    ) == Counter(
        (doc_id, start, min(length - start, max_capacity))
        for doc_id, raw_length in lengths
        for length in [max(raw_length or 0, 0)]
        for start in range(0, max(length, 1), max_capacity)
    )
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.sequence_offset or 0):
        sequences[chunk.sequence_id].append(chunk)
    assert all(chunk.n_tokens == 0 for chunk in sequences.pop(None, []))
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (chunk.n_tokens for chunk in sequence), initial=0
        )
        assert [chunk.sequence_offset for chunk in sequence] == offsets
        assert {chunk.capacity for chunk in sequence} == {
            min(c for c in capacities if c >= total_tokens)
        }
    return sum(chunk.n_tokens for chunk in chunks) / sum(
        sequence[0].capacity for sequence in sequences.values()
    )


def test_sample_documents_pack_with_high_utilization(spark, sample_dir):
    lengths = [
        (i, count + 1) for i, count in queries.token_counts(spark, sample_dir).collect()
    ]
    chunks = queries.best_fit_packing(spark, sample_dir).collect()
    assert assert_valid_packing(chunks, lengths, SEQUENCE_LENGTHS) > 0.95


def test_edge_case_lengths_pack_deterministically_across_shards(spark):
    lengths = [
        *enumerate([None, 0, -5, 1, 16, 17, 32, 5000, *[3] * 200]),
        (None, 7),
        (4, 16),
    ]
    lengths_df = make_lengths_df(spark, lengths)
    chunks = pack_sequences(lengths_df, COSTS, pieces_per_share=50).collect()
    assert_valid_packing(chunks, lengths, COSTS)
    repartitioned_chunks = pack_sequences(
        lengths_df.repartition(5), COSTS, pieces_per_share=50
    ).collect()
    assert Counter(repartitioned_chunks) == Counter(chunks)


@pytest.mark.parametrize(
    "crowd",
    [[(7, 5)] * 1003, [(None, 1 + i % 16) for i in range(1003)]],
    ids=["row", "id"],
)
def test_duplicate_rows_or_ids_do_not_skew_shards(spark, crowd):
    lengths = [*((i, 1 + i % 16) for i in range(1997)), *crowd]
    chunks = pack_sequences(
        make_lengths_df(spark, lengths), COSTS, pieces_per_share=300
    ).collect()
    assert_valid_packing(chunks, lengths, COSTS)
    shard_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 360


def test_empty_input(spark):
    assert pack_sequences(make_lengths_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="sequence length"):
        pack_sequences(make_lengths_df(spark, []), {})


def test_best_fit_matches_hand_computed_example():
    # Size 10 needs a bin of capacity 16. Size 7 opens a bin of 8, which has the lowest cost per
    # token. Size 6 fills the first bin, and size 3 opens a bin of 4, the cheapest for the remainder.
    bins, offsets, capacities = best_fit([10, 7, 6, 3], COSTS)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 2], [0, 0, 10, 0])
    assert capacities.tolist() == [16, 8, 4]


def test_fill_sequences_follows_packing_plan(spark):
    rows = [(1, list(range(18))), (None, [70] * 5), (2, []), (3, None)]
    encoded_df = make_df(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32()))
    plan_df = pack_sequences(
        make_lengths_df(spark, [(i, len(ids or [])) for i, ids in rows]), COSTS
    )
    expected = [
        (0, list(range(16)), [0]),
        (1, [70, 70, 70, 70, 70, 16, 17, -1], [0, 5]),
    ]
    assert_rows_equal(fill_sequences(plan_df, encoded_df, padding_id=-1), expected)


@pytest.mark.parametrize("rows", [[(1, [7] * 2)], [(1, [7] * 4)], []])
def test_fill_sequences_raises_on_token_count_mismatch(spark, rows):
    encoded_df = make_df(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32()))
    plan_df = pack_sequences(make_lengths_df(spark, [(1, 3)]), COSTS)
    assert fill_sequences(plan_df.limit(0), encoded_df, padding_id=-1).collect() == []
    with pytest.raises(Exception, match="Document 1 has not as many tokens"):
        fill_sequences(plan_df, encoded_df, padding_id=-1).collect()


def test_packing_matches_naive_best_fit(spark):
    lengths = [(i, 1 + i * i % 37) for i in range(60)]
    chunks = [
        (min(n - start, 16), i, start) for i, n in lengths for start in range(0, n, 16)
    ]
    chunks.sort(key=lambda chunk: (-chunk[0], *chunk[1:]))
    bins, placements = [], []
    for step, (size, doc_id, start) in enumerate(chunks):
        if not (candidates := [b for b in bins if b["room"] >= size]):
            remaining_tokens = sum(chunk[0] for chunk in chunks[step:])
            capacity = min(
                (c for c in COSTS if c >= size),
                key=lambda c: COSTS[c] / min(c, remaining_tokens),
            )
            bins += (
                candidates := [
                    {"number": len(bins), "room": capacity, "load": 0, "used": step}
                ]
            )
        best_bin = min(candidates, key=lambda b: (b["room"], -b["used"]))
        placements.append((doc_id, start, size, best_bin, best_bin["load"]))
        best_bin.update(
            room=best_bin["room"] - size, load=best_bin["load"] + size, used=step
        )
    expected = [
        (
            *chunk,
            b["number"],
            min((c for c in COSTS if c >= b["load"]), key=COSTS.get),
            offset,
        )
        for *chunk, b, offset in placements
    ]
    assert_rows_equal(pack_sequences(make_lengths_df(spark, lengths), COSTS), expected)


def test_bin_capacity_shrinks_to_fit_contents():
    assert best_fit([6, 6, 6], {6: 7, 10: 10})[2].tolist() == [6, 6, 6]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=60))
def test_best_fit_selects_bin_with_least_free_space(sizes):
    sizes.sort(reverse=True)
    free_space = []
    for step, (size, bin_index) in enumerate(zip(sizes, best_fit(sizes, COSTS)[0])):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_index] == min(candidates)
        else:
            assert bin_index == len(free_space)
            cost_per_token = {
                c: cost / min(c, sum(sizes[step:])) for c, cost in COSTS.items()
            }
            free_space.append(
                min((c for c in COSTS if c >= size), key=cost_per_token.get)
            )
        free_space[bin_index] -= size
