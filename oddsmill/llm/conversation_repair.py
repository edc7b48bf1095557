"""Detect faults in conversations and repair them with the minimum-cost edit sequence.

`edit_lattice` defines a well-formed conversation and finds the edits with the auction shortest-path
algorithm. A typical conversation is shuffled once and repaired in one task. Longer ones are split
into chunks. Each chunk is reduced to a single stage, a second search over those stages resolves the
boundary states, and then all chunks are repaired in parallel. Both paths give the same result.

A turn has at most one fault, checked in this order: blank if its text is only ASCII whitespace,
duplicate if its role and text appeared earlier, and truncated if it does not end in ".", "!" or
"?". Blank and duplicate turns are always deleted.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, make_valid_utf8, xxhash64

from oddsmill.llm import edit_lattice
from oddsmill.llm.auction import Arc
from oddsmill.llm.edit_lattice import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    Costs,
    EditLattice,
)
from oddsmill.llm.row_streams import Rows, map_rows
from oddsmill.llm.turns import assign_turn_positions, normalize_turns, turn_hash
from oddsmill.operators.skew import join_bounded_lookup, find_skewed_keys
from oddsmill.session import materialize

TURNS_PER_CHUNK = 1024

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = ".!?"

_CHUNK_KEY = ("conv_id", "piece")
_TURN_COLUMNS = ("turn", "role", "text")
_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT_SCHEMA = f"conv_id long, {' long, '.join(_COUNT_COLUMNS)} long, audit string, repaired_sha256 string"
_REPAIRED_SCHEMA = """
    conv_id long, piece long, position int, edit string, turn long, role string, text string
"""
_CHUNK_SUMMARY_SCHEMA = """
    conv_id long, piece long, counts array<long>, audit string, transcript binary,
    outer_speakers array<int>, outer_numbers array<long>
"""


class _Chunk(NamedTuple):
    """Consecutive turns to repair from state `entry` to `target` (None for the final chunk)."""

    conv_id: int
    number: int
    entry: int
    target: int | None
    turns: list[tuple]
    speakers: list[int]
    faults: list[int]

    @property
    def shape(self) -> bytes:
        return edit_lattice.encode_shape(self.speakers, self.faults)

    def repair(self, lattice: EditLattice) -> tuple[Arc, Iterator[tuple]]:
        edits = lattice.cheapest(self.shape, self.entry, self.target)
        return edits, edit_lattice.apply_edits(edits.label, self.turns, self.entry)


def repair_conversations(
    turns_df: DataFrame, costs: Costs = Costs(), piece_turns: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Return the repaired turns. Sort by `piece` and `position` to get conversation order.

    Each row has its `edit`, original `turn`, `role` and `text`. An inserted turn has a null `turn`
    and empty text. A conversation whose turns are all deleted produces no rows.

    `turns_df` has `conv_id`, `turn`, `role` and `text`. Turns are ordered by number (nulls first),
    then by role and text, so a repeated row is a duplicate. A null role is unknown, a null text is
    blank, and texts are compared in full. Rows with a null `conv_id` are dropped. Empty input
    returns no rows.
    """
    unsplit_df, split_df = _build_chunk_rows(turns_df, costs, piece_turns)
    repair = partial(
        map_rows, kernel=partial(_repair_chunks, costs), schema=_REPAIRED_SCHEMA
    )
    return (
        repair(unsplit_df)
        if split_df is None
        else repair(unsplit_df).union(repair(split_df))
    )


def build_repair_report(
    turns_df: DataFrame,
    expected_df: DataFrame | None = None,
    costs: Costs = Costs(),
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Report each conversation's faults and the edits that `repair_conversations` applies.

    | Column | Meaning |
    | --- | --- |
    | `gaps` | Number of missing turn numbers between the minimum and the maximum |
    | `blank`, `duplicate`, `truncated` | Number of turns with that fault |
    | `illegal` | Number of illegal role transitions between adjacent turns |
    | `cost`, `audit` | Total cost of the minimum-cost edits, and their codes in order |
    | `repaired_sha256` | Digest of the repaired turns as `role:text`, joined by newlines |

    A `conv_id` in `expected_df` with no turns is reported as empty, with no faults. SHA-256 is
    sequential, so the repaired chunks of a long conversation are streamed through it in order.
    """
    unsplit_df, split_df = _build_chunk_rows(turns_df, costs, piece_turns)
    report_df = map_rows(
        unsplit_df,
        lambda rows: _merge_chunk_summaries(_summarize_chunks(costs, rows)),
        _REPORT_SCHEMA,
    )
    if split_df is not None:
        summaries_df = map_rows(
            split_df,
            partial(_summarize_chunks, costs),
            _CHUNK_SUMMARY_SCHEMA,
            rows_at_a_time=1,
        )
        sorted_df = summaries_df.repartition("conv_id").sortWithinPartitions(
            *_CHUNK_KEY
        )
        report_df = report_df.union(
            map_rows(sorted_df, _merge_chunk_summaries, _REPORT_SCHEMA)
        )
    if expected_df is None:
        return report_df
    defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    expected_ids_df = (
        expected_df.select(col("conv_id").cast("long")).dropna().distinct()
    )
    return report_df.join(expected_ids_df, "conv_id", "full").fillna(defaults)


def _build_chunk_rows(
    turns_df: DataFrame, costs: Costs, piece_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Build the `_read_chunks` input for unsplit conversations and for split ones, if any."""
    turns_df = normalize_turns(turns_df)
    split_df = None
    if (skewed_keys_df := find_skewed_keys(turns_df, ["conv_id"])) is not None:
        skewed_keys_df = skewed_keys_df.select("_match", lit(True).alias("is_long"))
        flagged_df = join_bounded_lookup(turns_df, skewed_keys_df, xxhash64("conv_id"))
        turns_df = flagged_df.where(isnull("is_long"))
        split_df = _split_conversations(flagged_df.where("is_long"), costs, piece_turns)
    return (
        _with_chunk_defaults(
            turns_df.repartition("conv_id").sortWithinPartitions(
                "conv_id", *_TURN_COLUMNS
            )
        ),
        split_df,
    )


def _split_conversations(
    turns_df: DataFrame, costs: Costs, piece_turns: int
) -> DataFrame:
    def partition_by_chunk(rows: DataFrame) -> DataFrame:
        return _with_chunk_defaults(
            rows.repartition(*_CHUNK_KEY).sortWithinPartitions("conv_id", "position")
        )

    numbered_df = materialize(
        assign_turn_positions(turns_df.select("*", turn_hash()), *_TURN_COLUMNS),
        "long-turns",
    )
    first_seen_df = numbered_df.groupBy("conv_id", "role", "text").agg(
        F.min("position").alias("position")
    )
    first_seen_df = first_seen_df.select(
        "conv_id", "position", lit(False).alias("is_repeat")
    )
    flagged_df = materialize(
        numbered_df.join(first_seen_df, ["conv_id", "position"], "left")
        .fillna({"is_repeat": True})
        .withColumn("piece", expr(f"position DIV {piece_turns}")),
        "marked-turns",
    )
    stages_df = map_rows(
        partition_by_chunk(flagged_df),
        partial(_build_chunk_stages, costs),
        "conv_id long, piece long, arcs array<array<array<long>>>",
    )
    boundaries_df = map_rows(
        stages_df.repartition("conv_id").sortWithinPartitions(*_CHUNK_KEY),
        partial(_resolve_chunk_boundaries, costs),
        "conv_id long, piece long, entry int, target int",
    )
    return partition_by_chunk(flagged_df.join(boundaries_df, list(_CHUNK_KEY)))


def _with_chunk_defaults(rows: DataFrame) -> DataFrame:
    """Add any missing chunk columns, using the defaults for an unsplit conversation."""
    defaults = {
        "piece": 0,
        "entry": edit_lattice.NOBODY,
        "target": None,
        "is_repeat": 0,
    }
    missing_cols = {
        name: lit(defaults[name]).cast("int")
        for name in defaults.keys() - set(rows.columns)
    }
    text_cols = [make_valid_utf8(name).alias(name) for name in ("role", "text")]
    return rows.withColumns(missing_cols).select(
        *_CHUNK_KEY, "entry", "target", "is_repeat", "turn", *text_cols
    )


def _read_chunks(rows: Rows) -> Iterator[_Chunk]:
    for header, chunk_rows in groupby(rows, itemgetter(0, 1, 2, 3)):
        chunk, seen = _Chunk(*header, [], [], []), set()
        for *_, is_repeat, number, role, text in chunk_rows:
            chunk.turns.append((number, role, text))
            chunk.speakers.append(edit_lattice.role_to_speaker(role))
            chunk.faults.append(
                _classify_fault(text, is_repeat or (role, text) in seen)
            )
            seen.add((role, text))
        yield chunk


def _classify_fault(text: str, is_duplicate: bool) -> int:
    last_char = text.rstrip(_WHITESPACE)[-1:]
    if not last_char:
        return BLANK
    if is_duplicate:
        return DUPLICATE
    return SOUND if last_char in _SENTENCE_TERMINATORS else TRUNCATED


def _build_chunk_stages(costs: Costs, rows: Rows) -> Rows:
    """Reduce each chunk to one stage. Labels are as long as the chunk, so only arc order is kept."""
    lattice = EditLattice(costs)
    for chunk in _read_chunks(rows):
        stage = lattice.as_one_stage(chunk.shape)
        yield chunk.conv_id, chunk.number, [
            [(arc.cost, arc.target) for arc in arcs] for arcs in stage
        ]


def _resolve_chunk_boundaries(costs: Costs, rows: Rows) -> Rows:
    lattice = EditLattice(costs)
    for conv_id, chunks in groupby(rows, itemgetter(0)):
        stages = [
            [[Arc("", *arc) for arc in arcs] for arcs in stage] for *_, stage in chunks
        ]
        for chunk_index, states in enumerate(pairwise(lattice.borders(stages))):
            yield conv_id, chunk_index, *states


def _repair_chunks(costs: Costs, rows: Rows) -> Rows:
    lattice = EditLattice(costs)
    for chunk in _read_chunks(rows):
        _, turns = chunk.repair(lattice)
        for position, turn in enumerate(turns):
            yield chunk.conv_id, chunk.number, position, *turn


def _summarize_chunks(costs: Costs, rows: Rows) -> Rows:
    """Yield each chunk's partial report, with its first and last speakers and turn numbers."""
    lattice = EditLattice(costs)
    for chunk in _read_chunks(rows):
        edits, turns = chunk.repair(lattice)
        turn_numbers = [number for number, *_ in chunk.turns if number is not None]
        fault_counts = map(chunk.faults.count, (BLANK, DUPLICATE, TRUNCATED))
        counts = (
            _count_gaps(turn_numbers),
            *fault_counts,
            _count_illegal_transitions(chunk.speakers),
            edits.cost,
        )
        transcript = "\n".join(f"{role}:{text}" for *_, role, text in turns).encode()
        boundary_values = [
            values[:1] + values[-1:] for values in (chunk.speakers, turn_numbers)
        ]
        yield chunk.conv_id, chunk.number, counts, edits.label, transcript, *boundary_values


def _merge_chunk_summaries(accounts: Rows) -> Rows:
    for conv_id, summaries in groupby(accounts, itemgetter(0)):
        totals = [0] * len(_COUNT_COLUMNS)
        audits = []
        digest = sha256()
        separator = b""
        last_speaker, last_number = [], []
        for _, _, counts, audit, transcript, speakers, turn_numbers in summaries:
            gaps = _count_gaps(last_number + turn_numbers[:1])
            illegal = _count_illegal_transitions(last_speaker + speakers[:1])
            totals = list(map(sum, zip(totals, counts, (gaps, 0, 0, 0, illegal, 0))))
            last_speaker = speakers[1:]
            last_number = turn_numbers[1:]
            audits.append(audit)
            if transcript:
                digest.update(separator + transcript)
                separator = b"\n"
        yield conv_id, *totals, "".join(audits), digest.hexdigest()


def _count_gaps(turn_numbers: list[int]) -> int:
    return sum(
        max(current - previous - 1, 0) for previous, current in pairwise(turn_numbers)
    )


def _count_illegal_transitions(speakers: list[int]) -> int:
    return sum(
        not edit_lattice.is_legal_transition(*pair) for pair in pairwise(speakers)
    )
