"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor)."""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode the deltas of a non-empty, ascending array of non-negative longs.

    The header holds the count and the remainder bit width. It is followed by all remainders in
    binary, then all quotients in unary. Storing them separately adds no overhead and lets NumPy
    vectorize the decoding of both.
    """
    deltas = np.diff(sorted_values, prepend=0)
    bit_width = max((int(sorted_values[-1]) // len(sorted_values)).bit_length() - 1, 0)
    delta_bytes = deltas.astype("<i8").view(np.uint8).reshape(-1, 8)
    remainders = np.unpackbits(delta_bytes, axis=1, bitorder="little")[:, :bit_width]
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return (
        struct.pack(_HEADER_FORMAT, len(deltas), bit_width)
        + np.packbits(bits).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back into the original sorted values."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
