"""Rolling hashes over byte buffers, vectorised with numpy.

``rolling_hashes`` gives every window of a fixed length a 64-bit value that
depends on the window's bytes alone, whichever buffer and offset it lies at,
so equal strings can be matched across tasks by value.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        step = np.full(size, _BASE, np.uint64)
        step[0] = 1
        _powers = np.cumprod(step)
        step = np.full(size, _INVERSE, np.uint64)
        step[0] = 1
        _inverses = np.cumprod(step)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` derives the hash of any span of ``data`` (uint8)."""
    n = len(data)
    _grow(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_SYMBOLS[data] * _powers[:n], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``[start, end)``; equal bytes give equal hashes."""
    return mix((sums[end] - sums[start]) * _inverses[start])


def rolling_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` bytes, by start."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((sums[length:] - sums[:n]) * _inverses[:n])
