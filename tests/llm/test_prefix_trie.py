"""Test the prefix trie against a reference built from full conversations. All turns are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, md5, unhex

from oddsmill.llm import prefix_trie as trie_module
from oddsmill.llm.monoid import EMPTY, Monoid, SequenceSummary
from oddsmill.llm.prefix_trie import prefix_trie, with_last_turns
from oddsmill.llm.turns import turn_hash
from tests.llm.corpus import assert_rows_equal, make_df
from tests.llm.dialogues import (
    generate_turns,
    group_sorted_turns,
    reference_trie,
    make_turns_df,
)

TRIE_STAT_COLS = (
    *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
    *("saved_bytes", "ends_sha256"),
)
PRODUCTS_STRATEGY = st.lists(
    st.builds(SequenceSummary, st.just(1), st.integers(0, 9), st.binary(max_size=16))
)


def make_grafts_df(spark, rows):
    return make_df(
        spark, rows, conv_id=pa.int64(), base_id=pa.int64(), n_head=pa.int32()
    )


def make_branching_conversations(num_conversations: int) -> list[tuple]:
    """Generate short conversations with few distinct turns and sparse IDs, some of them negative."""
    rng = random.Random(3)
    messages = [("user", "Hi."), ("use", "rHi."), ("user", "é😀"), (None, None)]
    return [
        ((conv_index - 20) * 30_011, turn, *rng.choice(messages))
        for conv_index in range(num_conversations)
        for turn in range(rng.randint(1, 4))
    ]


@given(PRODUCTS_STRATEGY, PRODUCTS_STRATEGY, PRODUCTS_STRATEGY)
def test_monoid_associativity_and_identity(first, second, third):
    monoid = Monoid(1)
    a, b, c = map(monoid.product, (first, second, third))
    expected = monoid.product(first + second + third)
    assert monoid.combine(monoid.combine(a, b), c) == expected
    assert monoid.combine(a, monoid.combine(b, c)) == expected
    assert monoid.combine(EMPTY, a) == monoid.combine(a, EMPTY) == a


def test_trie_matches_hand_computed_example(spark):
    rows = [(n, 0, "system", "Be brief.") for n in (1, 2, 3)]
    rows += [
        (1, 1, "user", "Hi"),
        (2, 1, "user", "Hi"),
        (3, 1, "user", "Yo"),
        (2, 2, "tool", ""),
    ]
    turns_df = make_turns_df(spark, rows)
    nodes_df = prefix_trie(turns_df)
    assert_rows_equal(
        nodes_df.select(*TRIE_STAT_COLS[:-1]),
        [
            (1, 0, None, 3, 1, 2, 20),
            (1, 1, 1, 3, 2, 2, 20),
            (1, 2, 1, 2, 1, 1, 2),
            (2, 3, 1, 1, 0, 1, 0),
            (3, 2, 1, 1, 0, 1, 0),
        ],
    )
    enriched_df = with_last_turns(nodes_df.withColumn("text", lit(7)), turns_df)
    assert_rows_equal(
        enriched_df.select("conv_id", "depth", "role", "text"),
        [
            (1, 0, None, None),
            (1, 1, "system", "Be brief."),
            (1, 2, "user", "Hi"),
            (2, 3, "tool", ""),
            (3, 2, "user", "Yo"),
        ],
    )


def test_grafts_hot_keys_and_edge_case_rows(spark, tiny_slices):
    rows = make_branching_conversations(120) + [
        row for n in range(1, 30) for row in generate_turns(1, n, n % 9, 0.2)
    ]
    long_conversation = generate_turns(2, 31, 300, 0.9)
    rows += (
        long_conversation
        + [(32, *row[1:]) for row in long_conversation[:250]]
        + [(33, 4, "user", "Again.")] * 150
    )
    rows += [(34, None, "user", f"Tied {n}") for n in range(90)]
    rows += [
        (None, 0, "user", "Lost."),
        *[(n, 0, "user", "x" * 2_000_000) for n in (35, 36)],
    ]
    rng = random.Random(4)
    grafts = [
        (n, rng.choice([n, 5, 31, 32, 999, None]), rng.randint(0, 9))
        for n in range(1, 30)
    ]
    grafts += [(1_000 + n, 31, n % 40) for n in range(150)] + [(33, 32, 10**9)]
    grafts += [(n**5, 32, 2) for n in range(-400, -200)]
    ignored_grafts = [
        (33, 31, 2),
        (33, 2, 10**9),
        (34, 31, None),
        (35, 31, -1),
        (None, 31, 2),
    ]

    grafts_df = make_grafts_df(spark, grafts + ignored_grafts + grafts[:5])
    nodes = prefix_trie(make_turns_df(spark, rows), grafts_df, block_turns=7).collect()
    actual = [tuple(node[name] for name in TRIE_STAT_COLS) for node in nodes]
    assert sorted(actual, key=repr) == sorted(reference_trie(rows, grafts), key=repr)

    turns_by_conv = group_sorted_turns(rows)
    nodes_by_fingerprint = {bytes(node.fingerprint): node for node in nodes}
    node, path = max(nodes, key=lambda node: node.depth), []
    while node.depth:
        path.append(turns_by_conv[node.source_id][node.source_position])
        node = nodes_by_fingerprint[bytes(node.parent)]
    assert [turn[1:] for turn in reversed(path)] == [
        turn[1:] for turn in turns_by_conv[31]
    ]


@pytest.mark.parametrize("weak", ["Monoid", "turn_hash"])
def test_hash_collision_triggers_retry_with_new_seed(spark, monkeypatch, weak):
    seeds = []

    def collide_on_first_seed(seed: int):
        seeds.append(seed)
        if weak == "Monoid":
            return Monoid(seed) if seed else Monoid(seed, prime=5)
        return turn_hash(seed) if seed else unhex(md5("role")).alias("turn_hash")

    monkeypatch.setattr(trie_module, weak, collide_on_first_seed)
    rows = make_branching_conversations(40)
    assert_rows_equal(
        prefix_trie(make_turns_df(spark, rows)).select(*TRIE_STAT_COLS),
        reference_trie(rows),
    )
    assert seeds == [0, 1]


def test_empty_input_returns_no_nodes(spark):
    turns_df = make_turns_df(spark, [])
    nodes_df = prefix_trie(turns_df, make_grafts_df(spark, []))
    assert nodes_df.collect() == with_last_turns(nodes_df, turns_df).collect() == []
