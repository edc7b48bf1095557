"""Test conversation repair against an exhaustive search over edits. All turns are synthetic."""

from dataclasses import astuple
from itertools import pairwise, product
from math import inf

import pytest
from hypothesis import given
from hypothesis import strategies as st

from oddsmill.llm import edit_lattice
from oddsmill.llm.auction import Arc, compute_prices, trace_shortest_path
from oddsmill.llm.conversation_repair import repair_conversations, build_repair_report
from oddsmill.llm.edit_lattice import Costs, EditLattice
from tests.llm.corpus import assert_rows_equal
from tests.llm.dialogues import (
    generate_turns,
    group_sorted_turns,
    reference_repair,
    reference_report,
    make_turns_df,
)

TEXT_TEMPLATES = {
    edit_lattice.SOUND: "{}.",
    edit_lattice.TRUNCATED: "{}",
    edit_lattice.BLANK: "",
}
TURN_KINDS = list(product(("system", "user", "assistant", "tool"), TEXT_TEMPLATES))
COSTS_STRATEGY = st.builds(
    Costs, *[st.integers(min_cost, 6) for min_cost in (0, 0, 1, 0)]
)
ARCS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 2)), min_size=1, max_size=2
).map(lambda arcs: [Arc(label, *arc) for label, arc in zip("ab", arcs)])


def shape_and_turns(kinds) -> tuple[bytes, list[tuple]]:
    speakers = [edit_lattice.role_to_speaker(role) for role, _ in kinds]
    turns = [
        (n, role, TEXT_TEMPLATES[violation].format(n))
        for n, (role, violation) in enumerate(kinds)
    ]
    return (
        edit_lattice.encode_shape(speakers, [violation for _, violation in kinds]),
        turns,
    )


def make_edge_case_rows() -> list[tuple]:
    rows = [row for n in range(-5, 150) for row in generate_turns(1, n, n % 11, 0.7)]
    rows += (
        generate_turns(2, 200, 500, 0.9)
        + generate_turns(3, 201, 200, 0.5)
        + [(202, 1, "user", "Hm.")] * 120
    )
    rows += [
        (203, None, "assistant" if n % 3 else "user", f"Tied {n}.") for n in range(100)
    ]
    rows += [(204, 0, "user", "x" * 2_000_000 + "?"), (204, 9, "assistant", "No.")]
    return [*rows, (None, 0, "user", "Lost."), (205, None, None, None)]


@given(
    st.lists(st.lists(ARCS_STRATEGY, min_size=3, max_size=3), max_size=9),
    st.lists(st.sampled_from([0, 2, inf]), min_size=3, max_size=3),
)
def test_auction_finds_lexicographically_first_shortest_path(stages, exit_costs):
    paths = [(0, "", 0)]
    for stage in stages:
        paths = [
            (c + a.cost, labels + a.label, a.target)
            for c, labels, state in paths
            for a in stage[state]
        ]
    min_cost, labels = min(
        (cost + exit_costs[state], labels) for cost, labels, state in paths
    )

    prices = compute_prices(stages, exit_costs)
    assert prices[0][0] == min_cost
    for stage, (stage_prices, next_prices) in zip(stages, pairwise(prices)):
        assert all(
            p <= a.cost + next_prices[a.target]
            for p, arcs in zip(stage_prices, stage)
            for a in arcs
        )
    if min_cost < inf:
        assert (
            "".join(arc.label for arc in trace_shortest_path(stages, prices, 0))
            == labels
        )


def test_lattice_matches_reference_for_all_conversations_up_to_three_turns():
    lattice = EditLattice(Costs())
    for length in range(4):
        for shape, turns in map(shape_and_turns, product(TURN_KINDS, repeat=length)):
            audit, cost, _ = lattice.cheapest(shape)
            assert (cost, audit) == reference_repair(turns)[:2]


@given(
    st.lists(st.sampled_from(TURN_KINDS), min_size=1, max_size=30),
    COSTS_STRATEGY,
    st.integers(1, 8),
)
def test_chunked_repair_matches_reference_with_custom_costs(kinds, costs, chunk_size):
    shape, turns = shape_and_turns(kinds)
    lattice = EditLattice(costs)
    chunks = [
        shape[start : start + chunk_size] for start in range(0, len(shape), chunk_size)
    ]
    boundary_states = pairwise(
        lattice.borders([lattice.as_one_stage(chunk) for chunk in chunks])
    )
    arcs = [
        lattice.cheapest(chunk, *states)
        for chunk, states in zip(chunks, boundary_states)
    ]
    actual = sum(arc.cost for arc in arcs), "".join(arc.label for arc in arcs)
    assert actual == reference_repair(turns, astuple(costs))[:2]


def test_report_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because."),
    ]
    messages += [("user", "And the"), ("assistant", " ")]
    report = build_repair_report(
        make_turns_df(spark, [(1, 2 * n, *turn) for n, turn in enumerate(messages)])
    )
    assert_rows_equal(report.drop("repaired_sha256"), [(1, 5, 1, 1, 1, 3, 7, "KKDRDD")])


@pytest.mark.parametrize("is_split", [False, True], ids=["whole", "in_pieces"])
def test_reports_and_repairs_match_reference(spark, request, is_split):
    if is_split:
        request.getfixturevalue("tiny_slices")
    rows = make_edge_case_rows()
    turns_df = make_turns_df(spark, rows)
    conversations = group_sorted_turns(rows) | {999: []}
    expected_ids_df = make_turns_df(spark, [(999,), (999,), (200,), (None,)])
    report = build_repair_report(turns_df, expected_ids_df, piece_turns=7)
    assert_rows_equal(
        report,
        [reference_report(*conversation) for conversation in conversations.items()],
    )

    actual = {conv_id: [] for conv_id in conversations}
    repaired = sorted(
        repair_conversations(turns_df, piece_turns=7).collect(), key=lambda row: row[:3]
    )
    for row in repaired:
        actual[row.conv_id].append((row.role, row.text))
    assert actual == {
        conv_id: reference_repair(turns)[2] for conv_id, turns in conversations.items()
    }
    assert any(row.piece for row in repaired) == is_split


def test_empty_input_returns_no_rows(spark):
    empty_df = make_turns_df(spark, [])
    assert build_repair_report(empty_df, empty_df).collect() == []
    assert repair_conversations(empty_df).collect() == []


@pytest.mark.parametrize("wrong", [{"insert": 0}, {"delete": -1}, {"rerole": 0.5}])
def test_rejects_invalid_costs(wrong):
    with pytest.raises(ValueError, match="Costs must"):
        Costs(**wrong)
