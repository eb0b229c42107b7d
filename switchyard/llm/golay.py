"""Fuzzy keys from the perfect binary Golay code (23 bits, 12 of them free).

Every 23-bit word lies within 3 bits of exactly one codeword. The keys of a
word are the numbers of all codewords within 4 bits: one, or six for words
that are 3 bits from their nearest. Two words that differ in up to 2 bits
always share a key: the word midway between them is within 3 bits of some
codeword, which both then reach within 4.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS = 23, 11
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR = 0b1100_0111_0101
MAX_KEYS = 6


def _remainder(word: int) -> int:
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


_HIGH_REMAINDERS = np.array([_remainder(high << CHECK_BITS) for high in range(1 << (WORD_BITS - CHECK_BITS))])


def _error_table() -> np.ndarray:
    """By remainder: the differences to all codewords within 4 bits, the first repeated to fill the row."""
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(WORD_BITS), weight):
            word = sum(1 << bit for bit in bits)
            found[_remainder(word)].append(word)
    return np.array([row + row[:1] * (MAX_KEYS - len(row)) for row in found])


_ERRORS = _error_table()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Numbers of the codewords near each 23-bit word, six columns with repeats."""
    remainders = (words & ((1 << CHECK_BITS) - 1)) ^ _HIGH_REMAINDERS[words >> CHECK_BITS]
    return (words[:, None] ^ _ERRORS[remainders]) >> CHECK_BITS
