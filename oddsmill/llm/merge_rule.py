"""Check which pieces may be adjacent in a byte-pair encoding (BPE) model.

A sequence of pieces is a valid BPE tokenization if and only if every adjacent pair in it is one
(Berglund and van der Merwe, 2023). Disallowing all other pairs therefore makes the best path
through the lattice match the model's own segmentation, without running merges on the input text.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property
from operator import add

import numpy as np

# A lone surrogate, which no piece can contain.
_SENTINEL_CHAR = "\ud800"
_CACHE_BITS = 20
_HASH_MULTIPLIER = 0x61C8864680B583EB


class MergeRule:
    """Validates pairs of adjacent piece ids. Id -1 denotes the text boundary."""

    def __init__(self, texts: Sequence[str], priorities: Sequence[float]):
        """Index the merge priorities. Pieces with empty text, such as byte pieces, never merge."""
        self._texts = [text or _SENTINEL_CHAR for text in ("", *texts)]
        self._priority = {
            text: priority for text, priority in zip(texts, priorities) if len(text) > 1
        }

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache. Each slot holds its latest result as `2 * pair_id + is_allowed`."""
        return np.full(1 << _CACHE_BITS, -1)

    def allows(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return whether each piece may follow the corresponding previous piece."""
        pair_ids, slots = self._locate(prev_ids, piece_ids)
        cached = self._memo.take(slots)
        if (is_miss := cached >> 1 != pair_ids).any():
            unique_pairs, inverse = np.unique(pair_ids[is_miss], return_inverse=True)
            computed = 2 * unique_pairs + [
                self._stay_apart(pair_id) for pair_id in unique_pairs.tolist()
            ]
            cached[is_miss] = self._memo[slots[is_miss]] = computed[inverse]
        return cached & 1 == 1

    def allows_one(self, prev_id: int, piece_id: int) -> bool:
        """Scalar version of `allows` for a single pair."""
        pair_id, slot = self._locate(prev_id, piece_id)
        if (cached := self._memo.item(slot)) >> 1 != pair_id:
            cached = self._memo[slot] = 2 * pair_id + self._stay_apart(pair_id)
        return cached & 1 == 1

    def _locate(self, prev_ids: np.ndarray | int, piece_ids: np.ndarray | int) -> tuple:
        pair_ids = (prev_ids + 1) * len(self._texts) + piece_ids + 1
        return (
            pair_ids,
            pair_ids * _HASH_MULTIPLIER >> (64 - _CACHE_BITS) & (1 << _CACHE_BITS) - 1,
        )

    def _stay_apart(self, pair_id: int) -> bool:
        """Replay both pieces' merges in order, checking that no cross-boundary merge wins."""
        left_idx, right_idx = divmod(pair_id, len(self._texts))
        left_steps = iter(self._history(left_idx))
        right_steps = iter(self._history(right_idx))
        (left_priority, _, left_symbol), (right_priority, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_priority = self._priority.get(
                left_symbol + right_symbol, -math.inf
            )
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if right_priority > left_priority:
                right_priority, right_symbol, _ = next(right_steps)
            elif left_priority > -math.inf:
                left_priority, _, left_symbol = next(left_steps)
            else:
                return (
                    left_symbol == self._texts[left_idx]
                    and right_symbol == self._texts[right_idx]
                )

    @cached_property
    def _history(self) -> Callable[[int], list[tuple[float, str, str]]]:
        return cache(lambda idx: list(self._merges(self._texts[idx])))

    def _merges(self, text: str) -> Iterator[tuple[float, str, str]]:
        """Yield (next merge priority, first symbol, last symbol) at each BPE step for `text`.

        The highest-priority merge is applied first, with ties going to the leftmost.
        """
        symbols = list(text)
        while True:
            priorities = [
                self._priority.get(pair, -math.inf)
                for pair in map(add, symbols, symbols[1:])
            ]
            best_priority = max(priorities, default=-math.inf)
            yield best_priority, symbols[0], symbols[-1]
            if best_priority == -math.inf:
                return
            merge_idx = priorities.index(best_priority)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
