"""Fuzzy hashing of 23-bit words with the perfect binary Golay code.

Every 23-bit word lies within three bits of exactly one codeword. Two words that
differ in at most two bits therefore have a codeword within four bits of both:
the one nearest to a word between them. Listing the codewords within four bits
of each word (one, or six) turns "differ in at most two bits" into "share a key".
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR = 0b110001110101
WORD_BITS, CHECK_BITS = 23, 11
REACH = 4


def _syndromes() -> np.ndarray:
    """The remainder modulo the generator of each single-bit word."""
    out = []
    for bit in range(WORD_BITS):
        rest = 1 << bit
        for k in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
            if rest >> k & 1:
                rest ^= GENERATOR << (k - CHECK_BITS)
        out.append(rest)
    return np.array(out, np.int64)


def _error_patterns() -> np.ndarray:
    """For each syndrome, all error patterns of up to four bits; the first repeats as filler."""
    single, found = _syndromes(), [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(REACH + 1):
        for bits in combinations(range(WORD_BITS), weight):
            found[int(np.bitwise_xor.reduce(single[list(bits)])) if bits else 0].append(sum(1 << b for b in bits))
    most = max(map(len, found))
    return np.array([row + row[:1] * (most - len(row)) for row in found], np.int64)


_SINGLE = _syndromes()
_PATTERNS = _error_patterns()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each word, one row per word; repeats are filler."""
    words = words.astype(np.int64)
    syndrome = np.zeros_like(words)
    for bit in range(WORD_BITS):
        syndrome ^= np.where(words >> bit & 1, _SINGLE[bit], 0)
    return (words[:, None] ^ _PATTERNS[syndrome]) >> CHECK_BITS
