"""Synthetic conversations and pure-Python reference implementations of the conversation operators."""

import heapq
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import make_df

ROLES = (
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "admin",
    "User",
    "",
    None,
)
TEXTS = (
    "Hello.",
    "Why? \n",
    "Sure!",
    "And so",
    "é漢😀.",
    "Hello.\xa0",
    "",
    " \t",
    None,
)


def make_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    column_types = dict(
        conv_id=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string()
    )
    return make_df(spark, rows, **column_types)


def generate_turns(
    seed: int, conv_id: int, length: int, unique_fraction: float
) -> list[tuple]:
    """Generate turns with irregular numbering, roles and texts.

    About `unique_fraction` of the turns get a unique text; the rest are sampled from `TEXTS`.
    """
    rng = random.Random(f"{seed}:{conv_id}")
    rows = []
    for position in range(length):
        turn = rng.choice([position] * 12 + [position + 3, position - 1, None])
        unique_text = f"Line {conv_id} {position}{rng.choice('..!? ')}"
        text = unique_text if rng.random() < unique_fraction else rng.choice(TEXTS)
        rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice([1] * 15 + [2])
    return rows


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        for conv_id, turns in conversations.items()
    }


def reference_trie(
    rows: Iterable[tuple], prefix_refs: Iterable[tuple] = ()
) -> list[tuple]:
    """Return the nodes of the conversation trie, built from fully reconstructed conversations."""
    stored = {
        conv_id: [turn[1:] for turn in turns]
        for conv_id, turns in group_sorted_turns(rows).items()
    }
    reconstructed = stored | {
        conv_id: stored.get(base_id, [])[:prefix_length]
        + stored.get(conv_id, [])[prefix_length:]
        for conv_id, base_id, prefix_length in prefix_refs
    }
    nodes = []

    def visit(conv_ids: list[int], depth: int, parent: int | None) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(reconstructed[conv_id][depth : depth + 1])].append(conv_id)
        terminal_ids = ",".join(map(str, children.pop((), [])))
        child_stats = [
            visit(group, depth + 1, conv_ids[0]) for group in children.values()
        ]
        text_bytes = (
            len(reconstructed[conv_ids[0]][depth - 1][1].encode()) if depth else 0
        )
        leaves = sum(leaves for leaves, _ in child_stats) or 1
        saved_bytes = (
            sum(saved_bytes for _, saved_bytes in child_stats)
            + (len(conv_ids) - 1) * text_bytes
        )
        counts = len(conv_ids), len(children), leaves, saved_bytes
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                *counts,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
        return leaves, saved_bytes

    if reconstructed:
        visit(sorted(reconstructed), 0, None)
    return nodes


def reference_violations(turns: list[tuple]) -> list[str]:
    violations = []
    for position, (_, role, text) in enumerate(turns):
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        checks = {
            "blank": not non_whitespace,
            "duplicate": any(
                earlier[1:] == (role, text) for earlier in turns[:position]
            ),
            "truncated": not non_whitespace.endswith((".", "!", "?")),
        }
        violations.append(next(filter(checks.get, checks), "none"))
    return violations


def reference_repair(
    turns: list[tuple], costs: tuple = (1, 2, 5, 5)
) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit string and repaired (role, text) turns, using uniform-cost search."""
    rerole_cost, delete_cost, insert_cost, truncated_cost = costs
    violations = reference_violations(turns)
    frontier, visited = [(0, "", 0, [])], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        visited.add((position, initials[-1:]))
        edits = [("I", insert_cost, [(role, "")]) for role in ("user", "assistant")]
        for (_, role, text), violation in zip(
            turns[position : position + 1], violations[position:]
        ):
            edits.append(("D", delete_cost, []))
            if violation not in ("blank", "duplicate"):
                penalty = truncated_cost * (violation == "truncated")
                edits.append(("K", penalty, [(role, text)]))
                edits += [
                    ("R", rerole_cost + penalty, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, added_turns in edits:
            next_state = (
                cost + edit_cost,
                audit + edit,
                position + (edit != "I"),
                repaired + added_turns,
            )
            heapq.heappush(frontier, next_state)


def reference_report(
    conv_id: int, turns: list[tuple], costs: tuple = (1, 2, 5, 5)
) -> tuple:
    turn_numbers = {turn for turn, *_ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    violation_counts = map(
        reference_violations(turns).count, ("blank", "duplicate", "truncated")
    )
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = reference_repair(turns, costs)
    digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return conv_id, gaps, *violation_counts, illegal_transitions, cost, audit, digest
