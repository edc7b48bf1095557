"""Composable sequence fingerprints: the fingerprint of `a + b` follows from those of `a` and `b`.

This is a polynomial hash: a sequence's item hashes are the coefficients of a polynomial that is
evaluated at one point, modulo a prime. Two different sequences of n items collide at no more than
n of the 2^127 - 1 possible points.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

PRIME = (1 << 127) - 1
FINGERPRINT_BYTES = 16


class SequenceSummary(NamedTuple):
    """A sequence's item count, total size in bytes, and fingerprint."""

    length: int
    n_bytes: int
    fingerprint: bytes


EMPTY = SequenceSummary(0, 0, bytes(FINGERPRINT_BYTES))


class Monoid:
    """Concatenates sequence summaries at a seeded evaluation point. `EMPTY` is the identity."""

    def __init__(self, seed: int = 0, prime: int = PRIME):
        self.prime = prime
        self.point = int.from_bytes(blake2b(str(seed).encode()).digest()) % prime

    def combine(self, left: SequenceSummary, right: SequenceSummary) -> SequenceSummary:
        """Return the summary of `left` followed by `right`."""
        shifted = int.from_bytes(left.fingerprint) * pow(
            self.point, right.length, self.prime
        )
        value = (shifted + int.from_bytes(right.fingerprint)) % self.prime
        return SequenceSummary(
            left.length + right.length,
            left.n_bytes + right.n_bytes,
            value.to_bytes(FINGERPRINT_BYTES),
        )

    def product(self, summaries: Iterable[SequenceSummary]) -> SequenceSummary:
        """Combine all summaries in order."""
        return reduce(self.combine, summaries, EMPTY)

    def prefixes(
        self, summaries: Iterable[SequenceSummary]
    ) -> Iterator[SequenceSummary]:
        """Return the cumulative summary of each prefix, starting with `EMPTY`."""
        return accumulate(summaries, self.combine, initial=EMPTY)
