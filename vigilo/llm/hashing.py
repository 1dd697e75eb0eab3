"""Vectorised hashes of words and byte strings, equal on every machine."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_PLAIN = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE), np.full(size, BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    return _powers(1 << max(12, int(size).bit_length()))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash sums such that equal slices differ only by a power of the base."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0][:len(data)], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per slice [start, end), equal for equal bytes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_hashes(text: str, separators: np.ndarray = WHITE) -> np.ndarray:
    """Hashes of the words between ``separators``, A-Z taken as lower case."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(separators[data], prepend=True, append=True))
    return slice_hashes(prefix_hashes(data), edges[::2], edges[1::2])
