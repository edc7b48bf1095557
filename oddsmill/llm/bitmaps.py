"""Run-length encoded bitmaps that mark which items to keep.

A bitmap stores the lengths of alternating runs of kept and dropped items as LEB128 varints,
starting with a kept run. Items after the last run are kept, so an empty bitmap keeps everything.
"""

from collections.abc import Iterable, Iterator, Sequence


def keep_bitmap(dropped_positions: Iterable[int]) -> bytes:
    """Encode a bitmap that drops the given positions, which must be sorted but may repeat."""
    run_lengths, end = [], 0
    for position in dropped_positions:
        if position > end or not run_lengths:
            run_lengths += [position - end, 1]
        elif position == end:
            run_lengths[-1] += 1
        end = position + 1
    return bytes(byte for length in run_lengths for byte in _encode_leb128(length))


def kept_items(items: Sequence, bitmap: bytes) -> list:
    """Filter `items` by the bitmap, preserving order."""
    result, start = [], 0
    run_lengths = _decode_run_lengths(bitmap)
    for n_kept, n_dropped in zip(run_lengths, run_lengths):
        result += items[start : start + n_kept]
        start += n_kept + n_dropped
    return [*result, *items[start:]]


def _encode_leb128(value: int) -> Iterator[int]:
    while value > 0x7F:
        yield value & 0x7F | 0x80
        value >>= 7
    yield value


def _decode_run_lengths(bitmap: bytes) -> Iterator[int]:
    length = shift = 0
    for byte in bitmap:
        length |= (byte & 0x7F) << shift
        shift += 7
        if byte <= 0x7F:
            yield length
            length = shift = 0
