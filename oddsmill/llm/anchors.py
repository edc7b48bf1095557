"""Sample the suffixes that any long match must contain, by winnowing (Schleimer et al., 2003).

A window is any `match_bytes` consecutive bytes of one text. Its anchor (minimizer) is the position
whose next eight bytes have the lowest hash, among positions with at least `prefix_bytes` left in
the window. The choice depends only on the window's bytes, so identical windows have their anchors
at the same relative offset.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from oddsmill.llm.batches import sliding_uint64, is_run_start

_STRIDE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF_FFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Stretches(NamedTuple):
    """Anchor positions, with the start offsets of the first and last windows that select each."""

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Stretches":
        """Select entries by index array, boolean mask or slice."""
        return Stretches(*(column[indexer] for column in self))


@dataclass(frozen=True)
class AnchorConfig:
    """The minimum match length and the prefix length used as the suffix array sort key."""

    match_bytes: int = 200
    prefix_bytes: int = 32

    def __post_init__(self) -> None:
        if not 8 <= self.prefix_bytes <= self.match_bytes:
            raise ValueError(
                "A prefix must have at least 8 bytes, and no more than a match."
            )

    @property
    def places(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.match_bytes - self.prefix_bytes + 1

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> Stretches:
        """Compute the anchors and their window ranges for the texts delimited by `offsets`."""
        n_windows = len(data) - self.match_bytes + 1
        if n_windows < 1:
            return Stretches(*np.empty((3, 0), np.int64))
        runs = []
        for start in range(0, n_windows, _STRIDE):
            window_anchors = self._anchors(
                data[start : start + _STRIDE + self.match_bytes - 1]
            )
            first = np.flatnonzero(is_run_start(window_anchors))
            runs.append(np.stack([window_anchors[first], first]) + start)
        runs = np.concatenate(runs, axis=1)
        anchor, first = runs[:, is_run_start(runs[0])]
        text_end_idx = np.searchsorted(offsets, anchor, "right")
        last = np.minimum(
            np.r_[first[1:], n_windows] - 1, offsets[text_end_idx] - self.match_bytes
        )
        first = np.maximum(first, offsets[text_end_idx - 1])
        return Stretches(anchor, first, last).take(first <= last)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Find each window's anchor using a sliding minimum whose width doubles at each step."""
        hashes = (
            sliding_uint64(data)[: len(data) - self.prefix_bytes + 1] * _HASH_MULTIPLIER
        )
        min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < self.places:
            step = min(width, self.places - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        return (min_keys & _POSITION_MASK).view(np.int64)
