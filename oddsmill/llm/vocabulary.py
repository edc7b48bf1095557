"""A SentencePiece model's pieces and scores as an Aho-Corasick automaton over UTF-8 bytes.

A unigram model picks the segmentation with the highest total score. Ties are broken by the longest
last piece, then the longest piece before it, and so on. User-defined symbols score above zero.
In a BPE model all pieces have the same score, and the `MergeRule` allows only one path. BPE
user-defined symbols are extracted first, using leftmost-longest matching, and are never merged.
"""

import os
import pickle
import re
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor

from oddsmill.llm.batches import binary_array, concatenate_texts, flatten_binary_array
from oddsmill.llm.merge_rule import MergeRule
from oddsmill.llm.model_file import user_defined_ids

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's space marker, and its penalty for unknown characters below the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# A user-defined symbol's score per byte after the first, and the magnitude above which
# SentencePiece resets its running score to zero.
USER_DEFINED_BONUS = 0.1
SCORE_LIMIT = 100_000.0
# float32 represents every integer up to this value exactly.
FLOAT32_EXACT_INT_LIMIT = 1 << 24
# Sentinel piece index, used for the predecessor of the first piece.
NO_PIECE = -1

# Maps the digits 0-9 and the "#" prefix to the eleven high bytes that never occur in UTF-8.
_NON_UTF8_TRANSLATION = bytes.maketrans(b"0123456789#", bytes(range(0xF5, 0x100)))
_OFFSET_STRIDE = 1 << 20


class TextChunks(NamedTuple):
    """Texts split into runs that no piece crosses, deduplicated so each run is segmented only once.

    `sequence` holds the index into `distinct` for each run in text order, and `offsets` marks where
    each text starts in `sequence`.
    """

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """The matchable pieces of a model, with `ids`, `scores` and byte `lengths` indexed by piece.

    Every byte that is not already a piece is added as a fallback piece. The unknown-character score
    is assigned to a character's leading byte, so every text has a valid path and known characters
    are never split.

    `rounds` is true when scores must be accumulated sequentially with rounding to reproduce
    SentencePiece's ids. This applies to unigram models unless their scores are small integers.
    `exact_sums` disables the rounding: a few near ties may resolve differently, but the parts of a
    text can be segmented in parallel.
    """

    def __init__(self, model: bytes, exact_sums: bool = False):
        self.processor = sp = SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        ids = [
            i for i in range(len(sp)) if not any(check(i) for check in special_checks)
        ]
        # SentencePiece escapes every space in a text, so a piece with a literal space never matches.
        ids = [i for i in ids if " " not in sp.id_to_piece(i)]
        texts = [sp.id_to_piece(i).replace(SPACE_MARK, " ") for i in ids]
        fallback_bytes = sorted(
            set(range(256)) - {ord(text) for text in texts if len(text.encode()) == 1}
        )
        user_defined = user_defined_ids(model)
        self.rule, self._stand_ins = None, {}
        if _is_unigram(sp):
            scores = [
                (
                    _user_defined_score(sp.id_to_piece(i))
                    if i in user_defined
                    else sp.get_score(i)
                )
                for i in ids
            ]
        else:
            mergeable_texts = [
                "" if i in user_defined else text for i, text in zip(ids, texts)
            ]
            self.rule = MergeRule(
                mergeable_texts + [""] * len(fallback_bytes),
                [sp.get_score(i) for i in ids],
            )
            self._stand_ins = {
                t.encode(): _placeholder_bytes(i)
                for i, t in zip(ids, texts)
                if i in user_defined
            }
            scores = [0.0] * len(ids)
        unknown_score = (
            min(s for i, s in zip(ids, scores) if i not in user_defined)
            - UNKNOWN_PENALTY
        )
        scores += [
            0.0 if byte & 0xC0 == 0x80 else unknown_score for byte in fallback_bytes
        ]

        self.spellings = [text.encode() for text in texts] + [
            bytes([byte]) for byte in fallback_bytes
        ]
        patterns = [
            self._stand_ins.get(piece_bytes, piece_bytes)
            for piece_bytes in self.spellings
        ]
        self.ids = np.array(
            ids + [sp.piece_to_id(f"<0x{byte:02X}>") for byte in fallback_bytes],
            np.int32,
        )
        self.scores = np.array(scores, np.float32).astype(float)
        self.lengths = np.array([len(pattern) for pattern in patterns])
        self.reach = int(self.lengths.max())
        self.rounds = not (exact_sums or _sums_are_exact(self.scores, self.reach))
        self.unknown_id = sp.unk_id()
        self._build_automaton(patterns)

        self._inseparable = np.zeros((256, 256), bool)
        for pattern in patterns:
            self._inseparable[list(pattern[:-1]), list(pattern[1:])] = True
        if self.unknown_id in self.ids:
            # Without byte fallback, consecutive unknown characters collapse into one token.
            self._inseparable[np.ix_(fallback_bytes, fallback_bytes)] = True

    def __getstate__(self) -> bytes:
        """Compress the state sent to executors, since the transition table is highly redundant."""
        return zstandard.compress(cloudpickle.dumps(vars(self)))

    def __setstate__(self, state: bytes) -> None:
        vars(self).update(pickle.loads(zstandard.decompress(state)))

    def _build_automaton(self, patterns: list[bytes]) -> None:
        """Build the automaton breadth-first, with each state inheriting from its failure state."""
        prefixes = {
            piece[:end] for piece in patterns for end in range(1, len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        state_by_prefix = {
            prefix: state for state, prefix in enumerate([b"", *sorted_prefixes])
        }
        self._step = np.zeros(
            (len(state_by_prefix), 256), np.min_scalar_type(len(state_by_prefix))
        )
        self._longest = np.full(len(state_by_prefix), -1)
        self.shorter = np.full(len(patterns), -1)
        self._longest[[state_by_prefix[piece] for piece in patterns]] = range(
            len(patterns)
        )
        for _, layer in groupby(sorted_prefixes, len):
            edges = [
                (state_by_prefix[prefix[:-1]], prefix[-1], state_by_prefix[prefix])
                for prefix in layer
            ]
            parents, last_bytes, states = np.array(edges).T
            failure_states = self._step[parents, last_bytes]
            self._step[parents, last_bytes] = states
            self._step[states] = self._step[failure_states]
            exact_matches = self._longest[states]
            suffix_matches = self._longest[failure_states]
            self.shorter[exact_matches[exact_matches >= 0]] = suffix_matches[
                exact_matches >= 0
            ]
            self._longest[states] = np.where(
                exact_matches >= 0, exact_matches, suffix_matches
            )

    def normalise(self, texts: list[bytes]) -> list[bytes]:
        """Apply the model's normalization rules and convert space markers to literal spaces.

        A BPE model's user-defined symbols are replaced with placeholders no other piece matches.
        """
        normalize = self.processor.normalize
        normalised = [
            normalize(text.decode(errors="replace")).replace(SPACE_MARK, " ").encode()
            for text in texts
        ]
        if not self._stand_ins:
            return normalised
        longest_first = sorted(self._stand_ins, key=len, reverse=True)
        symbol_regex = re.compile(b"|".join(map(re.escape, longest_first)))
        return [
            symbol_regex.sub(lambda match: self._stand_ins[match[0]], text)
            for text in normalised
        ]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions that no piece can cross, including both ends."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def runs(self, normalised: list[bytes]) -> TextChunks:
        """Split the texts into dictionary-encoded runs at the boundaries no piece can cross."""
        data, offsets = concatenate_texts(normalised)
        is_boundary = self.cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = binary_array(data, boundaries).dictionary_encode()
        return TextChunks(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def each_run(self, normalised: bytes) -> Iterator[bytes]:
        """Yield the runs of one text in order, scanning `_OFFSET_STRIDE` bytes at a time."""
        start = 0
        for offset in range(0, len(normalised), _OFFSET_STRIDE):
            is_boundary = self.cuts(
                np.frombuffer(normalised, np.uint8)[offset:][: _OFFSET_STRIDE + 1]
            )[1:-1]
            for boundary in (np.flatnonzero(is_boundary) + offset + 1).tolist():
                yield normalised[start:boundary]
                start = boundary
        if normalised:
            yield normalised[start:]

    def matches(self, text: bytes) -> Iterator[list[int]]:
        """Yield the pieces ending at each byte, longest first."""
        state = 0
        for byte in text:
            state = self._step.item(state, byte)
            pieces = [self._longest.item(state)]
            while (piece := self.shorter.item(pieces[-1])) >= 0:
                pieces.append(piece)
            yield pieces

    def longest_matches(
        self, runs: pa.Array, run_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan the runs selected by `run_idx` in lockstep, yielding end nodes and longest matches.

        See `get_node_bounds` for node numbering. `shorter` links each match to the next-longest
        match ending at the same position.
        """
        data, _ = flatten_binary_array(runs)
        nodes, last_nodes = (bounds.take(run_idx) for bounds in get_node_bounds(runs))
        states = np.zeros(len(run_idx), np.intp)
        while len(nodes):
            states = self._step.take(states * 256 + data.take(nodes - run_idx)).astype(
                np.intp
            )
            nodes = nodes + 1
            yield nodes, self._longest.take(states)
            active_idx = np.flatnonzero(nodes < last_nodes)
            nodes, last_nodes, run_idx, states = (
                values.take(active_idx)
                for values in (nodes, last_nodes, run_idx, states)
            )


def _user_defined_score(symbol: str) -> float:
    return USER_DEFINED_BONUS * (len(symbol.encode()) - 1)


def _placeholder_bytes(piece_id: int) -> bytes:
    return (b"#%010d" % piece_id).translate(_NON_UTF8_TRANSLATION)


def _sums_are_exact(scores: np.ndarray, max_piece_bytes: int) -> bool:
    """Check whether every sum SentencePiece computes is an integer that float32 represents exactly."""
    max_abs_sum = SCORE_LIMIT + (max_piece_bytes + 1) * np.abs(scores).max()
    return bool(
        (scores == scores.round()).all() and max_abs_sum < FLOAT32_EXACT_INT_LIMIT
    )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library does not expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def get_node_bounds(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's first and last lattice node; a run of n bytes has n + 1 consecutive nodes."""
    _, offsets = flatten_binary_array(runs)
    return offsets[:-1] + np.arange(len(runs)), offsets[1:] + np.arange(len(runs))


def load_vocabulary(path: str | None = None, exact_sums: bool = False) -> Vocabulary:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

    The vocabulary is serialized with the tasks, so executors do not need access to the file.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a model file, or set TOKENIZER_DIR to {DEFAULT_MODEL}'s folder."
        )
    model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return Vocabulary(model_path.read_bytes(), exact_sums)
