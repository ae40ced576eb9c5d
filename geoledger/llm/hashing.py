"""Vectorised hashes of words and word sequences."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Any odd multipliers with well-mixed bits do; these come from a seeded generator.
_RNG = np.random.default_rng(20240229)
BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
POWER = np.uint64(0x9E3779B97F4A7C15)


def lower_ascii(text: bytes | None) -> bytes:
    return text.lower() if text else b""


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    values ^= values >> np.uint64(31)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    return values


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are parted by ASCII white space."""
    words = data.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
