"""The binary Golay code of length 23, and the codewords close to any 23-bit word.

The code is perfect: each word has exactly one codeword within three bits.  A word at
distance three from its codeword has five more at distance four, any other word has
none.  So two words one bit apart always share a codeword, if one of them lists its
nearest and the other all within four bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
CHECK_BITS = 11


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By high bits the remainder; by remainder the error patterns up to weight four, and their number."""
    high = np.array([_remainder(i << CHECK_BITS) for i in range(1 << 12)], np.int64)
    single = [_remainder(1 << bit) for bit in range(LENGTH)]
    errors, count = np.zeros((1 << CHECK_BITS, 6), np.int64), np.zeros(1 << CHECK_BITS, np.int64)
    nearest = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            remainder = 0
            for bit in bits:
                remainder ^= single[bit]
            if weight < 4:
                nearest[remainder] = weight
            if weight < 4 or nearest[remainder] == 3:
                errors[remainder, count[remainder]] = sum(1 << bit for bit in bits)
                count[remainder] += 1
    return high, errors, count


HIGH, ERRORS, COUNT = _tables()


def nearest(words: np.ndarray) -> np.ndarray:
    """The index (0 to 4095) of the codeword within three bits of each word."""
    return (words ^ ERRORS[HIGH[words >> CHECK_BITS] ^ (words & 2047), 0]) >> CHECK_BITS


def near(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All codeword indices within four bits: the position of each word, and the index."""
    remainder = HIGH[words >> CHECK_BITS] ^ (words & 2047)
    at = np.repeat(np.arange(len(words)), COUNT[remainder])
    nth = np.arange(len(at)) - np.repeat(np.cumsum(COUNT[remainder]) - COUNT[remainder], COUNT[remainder])
    return at, (words[at] ^ ERRORS[remainder[at], nth]) >> CHECK_BITS
