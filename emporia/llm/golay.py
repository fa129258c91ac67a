"""The binary Golay code as a fuzzy hash of 23-bit words.

The code's 4096 codewords lie so that every word is at most three bits from exactly one.  Two
words that differ in at most two bits have a word half-way between them, one bit from each,
whose codeword is at most four bits from both.  So near words share at least one of the
codewords within four bits, of which each word has one or six.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011
MOST_CODEWORDS = 6


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each word after division by the generator; zero for codewords."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ GENERATOR << (bit - 11), rest)
    return rest


def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome the error patterns of at most four bits, and their number."""
    patterns = np.array([sum(1 << b for b in bits) for size in range(5) for bits in combinations(range(23), size)])
    table, count = np.zeros((2048, MOST_CODEWORDS), np.int64), np.zeros(2048, np.int64)
    for syndrome, pattern in zip(syndromes(patterns).tolist(), patterns.tolist()):
        table[syndrome, count[syndrome]] = pattern
        count[syndrome] += 1
    return table, count


ERRORS, ERROR_COUNT = _errors()


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 12-bit indices of the codewords within four bits of each word, and which of the
    ``MOST_CODEWORDS`` columns are in use."""
    syndrome = syndromes(words)
    indices = (words.astype(np.int64)[:, None] ^ ERRORS[syndrome]) >> 11
    return indices, np.arange(MOST_CODEWORDS) < ERROR_COUNT[syndrome][:, None]
