"""Split texts into passages and extract vocabulary-free numeric features from each passage."""

import string
from itertools import pairwise

import numpy as np

from oddsmill.llm.batches import (
    MAX_BATCH_BYTES,
    bounded_slices,
    concatenate_texts,
    sliding_uint64,
    is_duplicated,
    sizes_to_offsets,
)

PASSAGE_BYTES = 384
# Repeated n-grams are only detected within the section of the text that contains the passage.
SECTION_BYTES = 1 << 15

# ASCII character classes. Two extra classes cover the remaining ASCII bytes and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",",
    "!?",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_REPEAT_BYTES = (8, 24)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

NUM_FEATURES = 128 + _NUM_CHAR_CLASSES**2 + len(_REPEAT_BYTES) + 1


def extract_passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Every byte belongs to exactly one passage, and an empty text yields one empty passage. The
    features are ASCII byte frequencies, character-class bigram frequencies, the fraction of words
    that start a repeated n-gram, and the passage length.
    """
    sections, section_counts = [], []
    for text in texts:
        boundaries = _even_split_offsets(len(text), SECTION_BYTES)
        sections += [text[start:stop] for start, stop in pairwise(boundaries)]
        section_counts.append(len(boundaries) - 1)
    batch_slices = bounded_slices(
        [len(section) for section in sections], MAX_BATCH_BYTES
    )
    features, counts = zip(
        *(
            _extract_section_features(sections[batch_slice])
            for batch_slice in batch_slices
        )
    )
    return (
        np.concatenate(features),
        sizes_to_offsets(np.concatenate(counts))[sizes_to_offsets(section_counts)],
    )


def _even_split_offsets(length: int, max_size: int) -> list[int]:
    num_parts = max(1, -(-length // max_size))
    return [length * part // num_parts for part in range(num_parts + 1)]


def _extract_section_features(sections: list[bytes]) -> tuple[np.ndarray, list[int]]:
    data, offsets = concatenate_texts(sections)
    sizes_by_section = [
        np.diff(_even_split_offsets(len(section), PASSAGE_BYTES))
        for section in sections
    ]
    sizes = np.concatenate(sizes_by_section)
    passage_ids = np.repeat(np.arange(len(sizes)), sizes)

    def compute_frequencies(values: np.ndarray, num_bins: int) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_bins + values, minlength=len(sizes) * num_bins
        )
        return counts.reshape(-1, num_bins) / np.maximum(sizes, 1)[:, None]

    prev_bytes = np.roll(data, 1)
    prev_bytes[offsets[offsets < len(data)]] = ord("\n")
    class_bigrams = _BYTE_TO_CHAR_CLASS.take(prev_bytes) * np.uint8(
        _NUM_CHAR_CLASSES
    ) + _BYTE_TO_CHAR_CLASS.take(data)
    word_starts = np.flatnonzero((prev_bytes <= ord(" ")) & (data > ord(" ")))
    word_counts = np.maximum(
        np.bincount(passage_ids[word_starts], minlength=len(sizes)), 1
    )
    repeat_rates = [
        np.bincount(
            passage_ids[_find_repeated_ngrams(data, offsets, word_starts, width)],
            None,
            len(sizes),
        )
        / word_counts
        for width in _REPEAT_BYTES
    ]
    columns = [
        compute_frequencies(data, 256)[:, :128],
        compute_frequencies(class_bigrams, _NUM_CHAR_CLASSES**2),
        *repeat_rates,
    ]
    features = np.column_stack([*columns, sizes / PASSAGE_BYTES]).astype(np.float32)
    return np.sqrt(features), [len(passage_sizes) for passage_sizes in sizes_by_section]


def _find_repeated_ngrams(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the starts whose `width`-byte n-gram has the same hash as another in the same section."""
    section_end = offsets[np.searchsorted(offsets, starts, "right")]
    in_bounds = starts + width <= section_end
    starts = starts[in_bounds]
    hashes = section_end[in_bounds].astype(np.uint64)
    for byte_offset in range(0, width, 8):
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + sliding_uint64(data)[
            starts + byte_offset
        ]
    return starts[is_duplicated(hashes)]
