"""Vectorised hashing of words, word sequences and character sequences of one text."""

from __future__ import annotations

import numpy as np

# Words are separated by blank, tab, line feed, vertical tab, form feed and carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_WHITESPACE = b" \t\n\v\f\r"

_BYTES = np.random.Generator(np.random.PCG64(1)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
# Longer texts are hashed in parts cut between words, which bounds memory.
_PART = 1 << 18

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        base = np.full(size, _BASE, dtype=np.uint64)
        inverse = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        base[0] = inverse[0] = 1
        _powers, _inverses = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


def _part_hashes(data: bytes) -> np.ndarray:
    chars = np.frombuffer(data, dtype=np.uint8)
    word = np.zeros(len(chars) + 2, dtype=np.int8)
    word[1:-1] = ~_SPACE[chars]
    edges = np.diff(word)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    powers, inverses = _power_tables(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[chars] * powers[: len(chars)], out=sums[1:])
    # A word's polynomial does not depend on its place once the power of its start is divided out.
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, A-Z taken as a-z."""
    data = text.encode("utf-8", "surrogatepass")
    parts, at = [], 0
    while len(data) - at > _PART:
        cut = max(data.rfind(bytes([c]), at, at + _PART) for c in _WHITESPACE)
        if cut < 0:
            later = [i for c in _WHITESPACE if (i := data.find(bytes([c]), at + _PART)) >= 0]
            cut = min(later, default=len(data) - 1)
        parts.append(_part_hashes(data[at : cut + 1]))
        at = cut + 1
    parts.append(_part_hashes(data[at:]))
    return np.concatenate(parts)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive items; fewer items are one run, none give none."""
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = out * _STEP + hashes[i : i + len(out)]
    return mix(out)
