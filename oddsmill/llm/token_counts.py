"""Count tokens with a Viterbi forward pass, without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary matches. Each position tracks its best score so far
and the number of tokens on that path, so no backtracking or shuffle is needed.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmill.llm.batches import map_texts, sizes_to_offsets
from oddsmill.llm.rounded_viterbi import RoundedViterbi
from oddsmill.llm.viterbi import LONG_RUN_BYTES, best_pieces, relax_short_runs
from oddsmill.llm.vocabulary import Vocabulary, get_node_bounds

_MAX_BATCH_BYTES = 1 << 22


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols` and `n_tokens` for every input row, including duplicates.

    `n_tokens` is the number of ids the tokenizer produces for the full text, excluding special
    tokens. It is zero for null and empty texts. Consecutive unknown pieces count as one token.
    """
    rounded_viterbi = RoundedViterbi(
        vocabulary, partial(_count_path_tokens, vocabulary)
    )

    def count_batch(texts: list[bytes]) -> list[np.ndarray]:
        normalised = vocabulary.normalise(texts)
        if vocabulary.rounds:
            return [
                np.array(
                    [sum(rounded_viterbi.summaries(text)) for text in normalised],
                    np.int64,
                )
            ]
        if len(texts) > 1:
            return [_count_text_tokens(vocabulary, normalised)]
        return [
            sum(
                _count_text_tokens(vocabulary, [part])
                for part in _split_text(vocabulary, normalised[0])
            )
        ]

    return map_texts(docs, count_batch, "n_tokens long", keep_cols, _MAX_BATCH_BYTES)


def _split_text(vocabulary: Vocabulary, text: bytes) -> Iterator[bytes]:
    """Split a text into parts of roughly `_MAX_BATCH_BYTES`, at boundaries no piece can cross."""
    start = 0
    for offset in range(0, len(text) - _MAX_BATCH_BYTES, _MAX_BATCH_BYTES):
        is_boundary = vocabulary.cuts(
            np.frombuffer(text, np.uint8, _MAX_BATCH_BYTES, offset)
        )[1:-1]
        for boundary in np.flatnonzero(is_boundary)[-1:] + offset + 1:
            yield text[start:boundary]
            start = boundary
    yield text[start:]


def _count_text_tokens(vocabulary: Vocabulary, normalised: list[bytes]) -> np.ndarray:
    runs = vocabulary.runs(normalised)
    counts = _count_tokens_per_run(vocabulary, runs.distinct)
    return np.diff(sizes_to_offsets(counts.take(runs.sequence))[runs.offsets])


def _count_tokens_per_run(vocabulary: Vocabulary, runs: pa.Array) -> np.ndarray:
    first_nodes, last_nodes = get_node_bounds(runs)
    counts = np.zeros(last_nodes.max(initial=0) + 1, np.int32)
    ends_with_unknown = np.zeros(len(counts), bool)
    for starts, ends, pieces in relax_short_runs(vocabulary, runs):
        ends_with_unknown[ends] = is_unknown = (
            vocabulary.ids.take(pieces) == vocabulary.unknown_id
        )
        counts[ends] = counts.take(starts) + ~(
            is_unknown & ends_with_unknown.take(starts)
        )
    for run_idx in np.flatnonzero(last_nodes - first_nodes > LONG_RUN_BYTES):
        counts[last_nodes[run_idx]] = _count_path_tokens(
            vocabulary, best_pieces(vocabulary, runs[run_idx].as_py())
        )
    return counts[last_nodes]


def _count_path_tokens(vocabulary: Vocabulary, winners: Iterator[int]) -> int:
    """Count the tokens in one run, given the best piece ending at each byte."""
    window = deque([(0, False)], maxlen=vocabulary.reach)
    for piece in winners:
        count, prev_is_unknown = window[-vocabulary.lengths.item(piece)]
        is_unknown = vocabulary.ids.item(piece) == vocabulary.unknown_id
        window.append((count + (not (is_unknown and prev_is_unknown)), is_unknown))
    return window[-1][0]
