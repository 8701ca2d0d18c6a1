"""Elias-Fano encoding of non-decreasing integer sequences, with random access.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are stored verbatim.
The high part ``h`` of value ``i`` sets bit ``h + i`` of a bit vector, and is recovered with a *select* query for the
``i``-th set bit.
"""

import struct

import numpy as np

from quayside.llm.arrays import lengths_to_offsets

# Header fields: value count, low bits per value, and number of blocks in the bit vector.
_HEADER_FORMAT = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_BITS = 256


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative, non-decreasing values. Layout: header, per-block rank directory, bit vector, low bits."""
    values = values.astype(np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("The values must be in rising order.")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
    num_blocks = ((max_value >> low_bits) + count) // _BLOCK_BITS + 1
    high = np.zeros((num_blocks, _BLOCK_BITS), bool)
    high.ravel()[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
    directory = lengths_to_offsets(high.sum(axis=1))[:-1].astype("<u4")
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & 1).astype(bool)
    packed_bits = (
        np.packbits(part, bitorder="little").tobytes() for part in (high, low)
    )
    return b"".join(
        (
            struct.pack(_HEADER_FORMAT, count, low_bits, num_blocks),
            directory.tobytes(),
            *packed_bits,
        )
    )


class EliasFano:
    """Zero-copy view of the encoded sequence at the start of ``data``, holding ``count`` values in ``size`` bytes."""

    def __init__(self, data: bytes | memoryview) -> None:
        self.count, self._low_bits, num_blocks = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        ends = np.cumsum(
            [
                _HEADER_BYTES,
                4 * num_blocks,
                num_blocks * _BLOCK_BITS // 8,
                (self.count * self._low_bits + 7) // 8,
            ]
        )
        self.size = int(ends[-1])
        _, directory, high, self._low = np.split(
            np.frombuffer(data, np.uint8, self.size), ends[:-1]
        )
        self._directory = directory.view("<u4")
        self._high = high.reshape(num_blocks, -1)

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Decode the values at the given indexes."""
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values.")
        bit_offsets = indexes[:, None] * self._low_bits + np.arange(self._low_bits)
        bits = (self._low[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(np.uint64)
        low = (bits << np.arange(self._low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (self._select(indexes) - indexes).astype(
            np.uint64
        ) << self._low_bits | low

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks. The directory limits each lookup to one block."""
        block = np.searchsorted(self._directory, ranks, "right") - 1
        prefix_counts = np.unpackbits(
            self._high[block], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        return block * _BLOCK_BITS + (
            prefix_counts > (ranks - self._directory[block])[:, None]
        ).argmax(axis=1)
