"""Vectorised hashes of byte spans, shared by the text operators.

A text is read once as UTF-8 bytes.  ``PrefixHash`` keeps running polynomial
sums, so the 64-bit hash of any span costs one subtraction and one
multiplication, whatever its length.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow(n: int) -> None:
    """Extend the cached powers of the base (and of its inverse) to ``n`` entries."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << int(n - 1).bit_length()
        steps = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, _INVERSE, dtype=np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def to_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; null reads as empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z only; all other bytes stay."""
    return _LOWER[data]


class PrefixHash:
    """Hashes of arbitrary spans of one byte array."""

    def __init__(self, data: np.ndarray):
        _grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers[: len(data)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for arrays of bounds; equal bytes give equal hashes."""
        return (self.sums[end] - self.sums[start]) * _inverses[start]

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of ``width`` bytes."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return (self.sums[width:] - self.sums[:n]) * _inverses[:n]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are neither blank nor TAB..CR."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words, A-Z lower-cased.

    A text with fewer words gives one hash for its whole word sequence; one
    without words gives none.
    """
    data = lower_ascii(to_bytes(text))
    start, end = word_bounds(data)
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    words = mix(PrefixHash(data).spans(start, end) + (end - start).astype(np.uint64))
    width = min(width, len(words))
    n = len(words) - width + 1
    combined = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        combined = mix(combined * np.uint64(_BASE) + words[i : i + n])
    return np.unique(combined)
