"""Viterbi forward pass over the lattice of vocabulary matches, finding each position's best piece.

Matches are visited longest first and replaced only by a strictly higher score, which reproduces
SentencePiece's tie-breaking. Each position stores its best score and, for the merge rule, the piece
that produced it.
"""

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from oddsmill.llm.vocabulary import NO_PIECE, Vocabulary, get_node_bounds

# Runs longer than this are too rare to benefit from vectorization.
LONG_RUN_BYTES = 128
# Sized so that a batch's nodes fit in the CPU cache.
_RUNS_PER_BATCH = 1 << 14


def relax_short_runs(
    vocabulary: Vocabulary, runs: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (start nodes, end nodes, pieces) for matches that improve their end node's best score.

    Runs of up to `LONG_RUN_BYTES` are processed in lockstep. A node's score is final before the
    node is used as a start.
    """
    first_nodes, last_nodes = get_node_bounds(runs)
    best_scores = np.full(last_nodes.max(initial=0) + 1, -np.inf)
    best_scores[first_nodes] = 0
    last_pieces = np.full(len(best_scores), NO_PIECE)
    short_run_idx = np.flatnonzero(last_nodes - first_nodes <= LONG_RUN_BYTES)
    for batch in np.array_split(
        short_run_idx, len(short_run_idx) // _RUNS_PER_BATCH + 1
    ):
        for ends, pieces in vocabulary.longest_matches(runs, batch):
            while len(ends):
                starts = ends - vocabulary.lengths.take(pieces)
                scores = best_scores.take(starts) + vocabulary.scores.take(pieces)
                is_better = scores > best_scores.take(ends)
                next_pieces = vocabulary.shorter.take(pieces)
                if vocabulary.rule:
                    is_better &= vocabulary.rule.allows(
                        last_pieces.take(starts), pieces
                    )
                    # With a merge rule, zero is the highest possible score, so stop early.
                    next_pieces[is_better & (scores == 0)] = NO_PIECE
                improved_idx = np.flatnonzero(is_better)
                pending_idx = np.flatnonzero(next_pieces != NO_PIECE)
                improved_ends = ends.take(improved_idx)
                improved_pieces = pieces.take(improved_idx)
                best_scores[improved_ends], last_pieces[improved_ends] = (
                    scores.take(improved_idx),
                    improved_pieces,
                )
                yield starts.take(improved_idx), improved_ends, improved_pieces
                ends = ends.take(pending_idx)
                pieces = next_pieces.take(pending_idx)


def best_pieces(vocabulary: Vocabulary, run: bytes) -> Iterator[int]:
    """Yield the best piece ending at each byte of a run, using constant memory."""
    get_length = vocabulary.lengths.item
    get_score = vocabulary.scores.item
    rule = vocabulary.rule
    window = deque([(0.0, NO_PIECE)], maxlen=vocabulary.reach)
    for pieces in vocabulary.matches(run):
        best_score, best_piece = -math.inf, NO_PIECE
        for piece in pieces:
            prev_score, prev_piece = window[-get_length(piece)]
            if prev_score + get_score(piece) > best_score and (
                not rule or rule.allows_one(prev_piece, piece)
            ):
                best_score = prev_score + get_score(piece)
                best_piece = piece
        window.append((best_score, best_piece))
        yield best_piece
