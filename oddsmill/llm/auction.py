"""Shortest paths through a lattice using the auction algorithm (Bertsekas, 1991).

A lattice is a sequence of stages. In each stage, arcs with non-negative integer costs lead from
every state to states of the next stage. Every node has a price, which never exceeds the cost of an
outgoing arc plus the price of that arc's target. An arc is tight when the two are equal.

An auction maintains a single path of tight arcs. It extends the path along a tight arc or, if there
is none, raises the last node's price until an arc is tight and contracts the path. Once the path
reaches its goal, the price of each node on it is the exact cost-to-go.
"""

from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple

# An auction's running time is quadratic in path length, so limit the stages that each one covers.
STAGES_PER_AUCTION = 6


class Arc(NamedTuple):
    """A transition to state `target` in the next stage."""

    label: str
    cost: int
    target: int


# Outgoing arcs for each state (at least one), in tie-breaking order for equal-cost paths.
Stage = Sequence[Sequence[Arc]]
Prices = list[list[float]]


def compute_prices(stages: Sequence[Stage], exit_costs: Sequence[float]) -> Prices:
    """Compute the node prices before each stage and after the last.

    The first column holds the minimum path cost from each state. An infinite exit cost forbids
    ending in that state. Auctions run backwards from the end, so each one's goal is a column whose
    prices are already exact.
    """
    prices = [*([0] * len(exit_costs) for _ in stages), list(exit_costs)]
    for goal in range(len(stages), 0, -STAGES_PER_AUCTION):
        for state in range(len(exit_costs)):
            _run_auction(stages, prices, max(goal - STAGES_PER_AUCTION, 0), state, goal)
    return prices


def _run_auction(
    stages: Sequence[Stage], prices: Prices, start: int, origin: int, goal: int
) -> None:
    path = [origin]
    while (column := start + len(path) - 1) < goal and prices[start][origin] < inf:
        arcs, next_prices = stages[column][path[-1]], prices[column + 1]
        candidate_costs = [cost + next_prices[target] for _, cost, target in arcs]
        min_cost = min(candidate_costs)
        if prices[column][path[-1]] == min_cost:
            path.append(arcs[candidate_costs.index(min_cost)].target)
        else:
            prices[column][path[-1]] = min_cost
            if len(path) > 1:
                path.pop()


def trace_shortest_path(
    stages: Sequence[Stage], prices: Prices, state: int
) -> Iterator[Arc]:
    """Yield the arcs of the shortest path from `state`, breaking ties by arc order.

    The state's initial price must be finite. Every arc on a shortest path is tight. The auctions
    always tried the first tight arc and raised prices until it lay on a shortest path, so greedily
    following the first tight arc is correct.
    """
    for stage, current, following in zip(stages, prices, prices[1:]):
        arc = next(
            arc
            for arc in stage[state]
            if current[state] == arc.cost + following[arc.target]
        )
        state = arc.target
        yield arc
