"""Viterbi forward pass that reproduces SentencePiece's float32 rounding of unigram score sums.

SentencePiece keeps a single float32 running score for the whole text. The choice between two
near-tied segmentations therefore depends on all preceding text, so runs must be processed in order.

Between consecutive powers of two, float32 values are evenly spaced and ties round to even. Shifting
the initial score by an even number of ULPs thus shifts every sum by the same amount and changes no
decision. Each run is therefore solved once per exponent and mantissa parity, and then cached.
"""

import math
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

from oddsmill.llm.viterbi import LONG_RUN_BYTES
from oddsmill.llm.vocabulary import (
    NO_PIECE,
    SCORE_LIMIT,
    FLOAT32_EXACT_INT_LIMIT,
    Vocabulary,
)

_RUN_CACHE_SIZE = 1 << 17

Summary = int | list[int]


class _CachedRun(NamedTuple):
    """Cached result of a run, valid for initial scores of one parity between `low` and `high`."""

    low: float
    high: float
    gain: float
    summary: Summary


class RoundedViterbi:
    """Segments texts run by run. `summarise` receives the best piece ending at each byte of a run."""

    def __init__(
        self, vocabulary: Vocabulary, summarise: Callable[[Iterator[int]], Summary]
    ):
        self._vocabulary = vocabulary
        self._summarise = summarise
        self._replays: dict[tuple, _CachedRun] = {}

    def summaries(self, normalised: bytes) -> Iterator[Summary]:
        """Yield the summary of each run in a normalised text, in order."""
        score = 0.0
        for run in self._vocabulary.each_run(normalised):
            mantissa, exponent = math.frexp(score)
            cache_key = run, exponent, mantissa * FLOAT32_EXACT_INT_LIMIT % 2
            if (
                cached := self._replays.get(cache_key)
            ) and cached.low < score < cached.high:
                score += cached.gain
                yield cached.summary
                continue
            forward = _ForwardPass(score)
            summary = self._summarise(forward.best_pieces(self._vocabulary, run))
            low, high = forward.alike_entries()
            if low < score < high and len(run) <= LONG_RUN_BYTES:
                if len(self._replays) >= _RUN_CACHE_SIZE:
                    self._replays.clear()
                self._replays[cache_key] = _CachedRun(
                    low, high, forward.score - score, summary
                )
            score = forward.score
            yield summary


class _ForwardPass:
    """Forward pass over a single run that tracks the minimum and maximum score reached."""

    def __init__(self, initial_score: float):
        self.entering = self.score = self.lowest = self.highest = initial_score

    def best_pieces(self, vocabulary: Vocabulary, run: bytes) -> Iterator[int]:
        """Yield the best piece ending at each byte, using memory independent of the run length.

        If the score's magnitude exceeds `SCORE_LIMIT` at the start of a character, the score is
        reset to zero and the same shift is applied to the best match spanning that position.
        """
        length_of = vocabulary.lengths.item
        score_of = vocabulary.scores.item
        recent_scores = deque(maxlen=vocabulary.reach)
        shifts = deque(maxlen=vocabulary.reach)
        for position, (byte, pieces) in enumerate(zip(run, vocabulary.matches(run))):
            if abs(self.score) > SCORE_LIMIT and byte & 0xC0 != 0x80:
                shifts.append((position, self.score))
                self.score = 0.0
            recent_scores.append(self.score)
            best_score = -math.inf
            best_piece = NO_PIECE
            shifted_to = position
            for piece in pieces:
                start = position + 1 - length_of(piece)
                for shift_position, shift in shifts:
                    if shifted_to < shift_position <= start:
                        best_score = _to_float32(best_score - shift)
                shifted_to = start
                if (
                    candidate := _to_float32(
                        recent_scores[-length_of(piece)] + score_of(piece)
                    )
                ) > best_score:
                    best_score, best_piece = candidate, piece
            self.score = best_score
            self.lowest, self.highest = min(self.lowest, best_score), max(
                self.highest, best_score
            )
            yield best_piece

    def alike_entries(self) -> tuple[float, float]:
        """Return the initial score bounds that keep all scores in one binade and within the limit."""
        power = math.copysign(2.0 ** math.frexp(self.entering)[1], self.entering)
        low, high = sorted([power / 2, power])
        return (
            max(low, -SCORE_LIMIT) + (self.entering - self.lowest),
            min(high, SCORE_LIMIT) - (self.highest - self.entering),
        )


def _to_float32(value: float) -> float:
    return array("f", (value,))[0]
