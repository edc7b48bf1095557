"""Model conversation repair as a shortest-path search over a lattice with one stage per turn.

A well-formed conversation is either empty or alternates user and assistant turns, starting with the
user and ending with the assistant, after an optional system turn. Roles are identified by their
first letter. A state represents the last speaker. Edits are encoded by their initial: Delete,
Insert, Keep or Rerole (reassign the role).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache
from math import inf

from oddsmill.llm.auction import Arc, Stage, compute_prices, trace_shortest_path

NOBODY, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND, TRUNCATED, DUPLICATE, BLANK = FAULTS = range(4)

_SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
# Edits needed to complete a conversation, indexed by its final state.
_CLOSING_EDITS = ("", "II", "I", "")
# Most conversations are short and share a few shapes, so repairs are cached by shape.
_SHAPE_CACHE_SIZE = 4096


@dataclass(frozen=True)
class Costs:
    """Cost of each edit type, plus the penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if not self.insert or any(
            not isinstance(cost, int) or cost < 0 for cost in astuple(self)
        ):
            raise ValueError(
                "Costs must be whole numbers from 0, and from 1 for inserting."
            )


def role_to_speaker(role: str) -> int:
    """Return the speaker state for a role, or NOBODY if the role is unknown."""
    return _SPEAKERS.get(role[:1], NOBODY)


def is_legal_transition(prev_speaker: int, speaker: int) -> bool:
    """Return whether `speaker` may directly follow `prev_speaker`."""
    return prev_speaker != NOBODY and speaker == _next_speaker(prev_speaker)


def encode_shape(speakers: Iterable[int], faults: Iterable[int]) -> bytes:
    """Encode each turn's speaker and fault in one byte. The edits depend on no other turn data."""
    return bytes(
        speaker * len(FAULTS) + fault for speaker, fault in zip(speakers, faults)
    )


def _next_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER


class EditLattice:
    """Find the minimum-cost edit sequence, breaking ties lexicographically."""

    def __init__(self, costs: Costs):
        self.costs = costs
        self._closing_costs = [costs.insert * len(edits) for edits in _CLOSING_EDITS]
        self._stages = [
            [sorted(self._arcs(state, speaker, fault)) for state in STATES]
            for speaker in STATES
            for fault in FAULTS
        ]
        self.cheapest = lru_cache(_SHAPE_CACHE_SIZE)(self._cheapest)

    def _arcs(self, state: int, speaker: int, fault: int) -> Iterator[Arc]:
        """Yield the candidate edits for one turn as arcs from `state`.

        An insertion shares an arc with the turn that follows it. Two consecutive insertions are
        never considered, since they would lead back to the same expected speaker.
        """
        yield Arc("D", self.costs.delete, state)
        if fault in (DUPLICATE, BLANK):
            return
        penalty = self.costs.truncated if fault == TRUNCATED else 0
        if (state, speaker) == (NOBODY, SYSTEM):
            yield Arc("K", penalty, SYSTEM)
        for insertion, prev_state in (("", state), ("I", _next_speaker(state))):
            expected_speaker = _next_speaker(prev_state)
            edit, cost = (
                ("K", 0) if speaker == expected_speaker else ("R", self.costs.rerole)
            )
            yield Arc(
                insertion + edit,
                self.costs.insert * len(insertion) + cost + penalty,
                expected_speaker,
            )

    def _cheapest(
        self, shape: bytes, entry: int = NOBODY, target: int | None = None
    ) -> Arc:
        """Return the minimum-cost edits as one arc to `target`, or to the conversation end if None."""
        return self._paths(shape, target)[entry]

    def _paths(self, shape: bytes, target: int | None) -> dict[int, Arc]:
        stages = [self._stages[turn_code] for turn_code in shape]
        target_costs = [0 if state == target else inf for state in STATES]
        prices = compute_prices(
            stages, self._closing_costs if target is None else target_costs
        )
        paths = {}
        for entry, cost in enumerate(prices[0]):
            if cost < inf:
                arcs = list(trace_shortest_path(stages, prices, entry))
                final_state = arcs[-1].target if arcs else entry
                closing_edits = _CLOSING_EDITS[final_state] if target is None else ""
                paths[entry] = Arc(
                    "".join(arc.label for arc in arcs) + closing_edits,
                    cost,
                    final_state,
                )
        return paths

    def as_one_stage(self, shape: bytes) -> Stage:
        """Collapse a chunk into one stage holding the shortest path between each pair of states."""
        paths_by_target = [self._paths(shape, target) for target in STATES]
        return [
            sorted(paths[entry] for paths in paths_by_target if entry in paths)
            for entry in STATES
        ]

    def borders(self, chunk_stages: Sequence[Stage]) -> list[int | None]:
        """Return each chunk's entry state on the shortest path, then None to mark the end."""
        arcs = trace_shortest_path(
            chunk_stages, compute_prices(chunk_stages, self._closing_costs), NOBODY
        )
        return [NOBODY, *(arc.target for arc in arcs)][:-1] + [None]


def apply_edits(
    edits: str, turns: Iterable[tuple], state: int = NOBODY
) -> Iterator[tuple]:
    """Apply `edits` to (number, role, text) turns, yielding (edit, number, role, text) tuples."""
    turns = iter(turns)
    for edit in edits:
        number, role, text = (None, None, "") if edit == "I" else next(turns)
        if edit != "D":
            role = role if edit == "K" else _ROLES[_next_speaker(state)]
            state = role_to_speaker(role)
            yield edit, number, role, text
