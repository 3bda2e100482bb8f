"""Elias-Fano code of a non-decreasing sequence of integers."""

from __future__ import annotations

import struct

import numpy as np


class EliasFano:
    """``n`` values up to ``u`` in about ``2 + log2(u / n)`` bits each.

    The low bits of each value are stored side by side. The high parts are a bit
    vector in which the ``i``-th one stands at ``high + i``; ones are counted
    for every 64 bytes, so :meth:`select` reads only the blocks it needs.
    """

    BLOCK = 64
    HEAD = struct.Struct("<QB")

    def __init__(self, data: bytes):
        self.n, self.low_bits = self.HEAD.unpack_from(data)
        size = (self.n * self.low_bits + 7) // 8
        body = np.frombuffer(data, np.uint8, offset=self.HEAD.size)
        self.low, self.high = body[:size], body[size:]
        padded = np.pad(self.high, (0, -len(self.high) % self.BLOCK))
        self.ones = np.concatenate(([0], np.cumsum(np.bitwise_count(padded.reshape(-1, self.BLOCK)).sum(axis=1, dtype=np.int64))))

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        """The code of ``values``."""
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1]) // n).bit_length() - 1 if n else 0
        low_bits = max(0, low_bits)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(values[-1]) >> low_bits) + n if n else 0, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls.HEAD.pack(n, low_bits) + np.packbits(low.astype(np.uint8).ravel()).tobytes() + np.packbits(high).tobytes()

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``."""
        index = np.asarray(index, np.int64)
        blocks, which = np.unique(np.searchsorted(self.ones, index, side="right") - 1, return_inverse=True)
        at = np.zeros(len(index), np.int64)
        for k, block in enumerate(blocks.tolist()):
            mine = which == k if len(blocks) > 1 else slice(None)
            bits = np.flatnonzero(np.unpackbits(self.high[block * self.BLOCK : (block + 1) * self.BLOCK]))
            at[mine] = bits[index[mine] - self.ones[block]] + block * self.BLOCK * 8
        value = (at - index) << self.low_bits
        for bit in range(self.low_bits):
            place = index * self.low_bits + bit
            value |= ((self.low[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1).astype(np.int64) << bit
        return value
