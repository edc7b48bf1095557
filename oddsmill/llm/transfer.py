"""Transfer matrices for chunks of a segmentation lattice, and their max-plus products."""

from collections.abc import Sequence
from itertools import batched

import numpy as np

from oddsmill.llm.vocabulary import NO_PIECE, Vocabulary


def transfer_matrix(
    vocabulary: Vocabulary, text: bytes, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute scores and tie-break ranks by entry and exit state, plus each entry's overhang.

    The states at `start` and `stop` are the matches covering the byte at that position. An entry's
    overhang is the number of bytes by which its match begins before `start`. A document boundary,
    where `text` begins or ends with the chunk, has a single state. Scores are defined up to an
    additive constant: text between two positions that no piece crosses contributes equally to
    every path, so it is skipped.
    """
    boundaries = np.flatnonzero(vocabulary.cuts(np.frombuffer(text, np.uint8)))
    boundaries = boundaries[(boundaries > start) & (boundaries <= stop)]
    skip_start, skip_end = (
        boundaries[[0, -1]] if len(boundaries) else (len(text), len(text))
    )
    matches = [
        [],
        *vocabulary.matches(text[:skip_start]),
        *vocabulary.matches(text[skip_end:]),
    ]
    stop -= skip_end - skip_start
    entries = (
        _covering_matches(vocabulary, matches, start) if start else [(0, 0, NO_PIECE)]
    )

    # Best path scores, with one row per position and one column per entry state.
    best_scores = np.full((len(matches), len(entries)), -np.inf)
    last_pieces = np.full(best_scores.shape, NO_PIECE)
    tie_ranks = np.zeros(best_scores.shape, np.int16)
    entry_starts, entry_ends, entry_pieces = np.array(entries).T
    entry_idx = np.arange(len(entries))
    best_scores[entry_ends, entry_idx] = 0

    def score_candidates(pieces: np.ndarray, starts: np.ndarray) -> np.ndarray:
        scores = best_scores[starts] + vocabulary.scores[pieces, None]
        if vocabulary.rule:
            scores[~vocabulary.rule.allows(last_pieces[starts], pieces[:, None])] = (
                -np.inf
            )
        return scores

    for end in range(start + 1, stop + 1):
        pieces, is_past_entry = np.array(matches[end]), entry_ends < end
        starts = end - vocabulary.lengths[pieces]
        scores = score_candidates(pieces, starts)
        best_match_idx = scores.argmax(axis=0)
        best_scores[end] = np.maximum(
            best_scores[end], scores[best_match_idx, entry_idx]
        )
        predecessors = np.where(is_past_entry, starts[best_match_idx], entry_starts)
        tie_ranks[end] = np.lexsort(
            (tie_ranks[predecessors, entry_idx], predecessors)
        ).argsort()
        if end != skip_start:
            last_pieces[end] = np.where(
                is_past_entry, pieces[best_match_idx], entry_pieces
            )

    if exits := _covering_matches(vocabulary, matches, stop):
        starts, _, pieces = np.array(exits).T
        scores = score_candidates(pieces, starts)
    else:
        starts, scores = [stop], best_scores[[stop]]
    return (scores - scores.max()).T, tie_ranks[starts].T, start - entry_starts


def _covering_matches(
    vocabulary: Vocabulary, matches: list[list[int]], position: int
) -> list[tuple]:
    """Return (start, end, piece) for each match that covers the byte at `position`."""
    ends = range(position + 1, min(position + vocabulary.reach + 1, len(matches)))
    edges = [
        (end - vocabulary.lengths[p], end, p) for end in ends for p in matches[end]
    ]
    return [edge for edge in edges if edge[0] <= position]


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply a vector or matrix by a matrix in the max-plus semiring."""
    return (left[..., None] + right).max(axis=-2)


def max_plus_scan(
    matrices: Sequence[np.ndarray], initial: np.ndarray
) -> list[np.ndarray]:
    """Return the input vector of each matrix, as an exclusive prefix scan starting from `initial`.

    Adjacent matrices are multiplied in pairs and the scan recurses on the products (Blelloch, 1990).
    """
    if len(matrices) == 1:
        return [initial]
    pairs = list(batched(matrices, 2))
    products = [
        max_plus_product(*pair) if len(pair) == 2 else pair[0] for pair in pairs
    ]
    vectors = []
    for pair, input_vector in zip(pairs, max_plus_scan(products, initial)):
        vectors += [input_vector, max_plus_product(input_vector, pair[0])]
    return vectors[: len(matrices)]


def best_entry_states(
    scores: Sequence[np.ndarray], tie_ranks: Sequence[np.ndarray]
) -> list[int]:
    """Backtrack along a document's best path and return its entry state for each chunk."""
    path = [0]
    for entry_scores, chunk_scores, ranks in reversed(
        [*zip(max_plus_scan(scores, np.zeros(1)), scores, tie_ranks)]
    ):
        path.append(
            np.lexsort(
                (ranks[:, path[-1]], -(entry_scores + chunk_scores[:, path[-1]]))
            )[0]
        )
    return path[:0:-1]
