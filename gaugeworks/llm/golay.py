"""The binary Golay code of length 23 as a fuzzy hash for short bit strings.

The code's 4096 codewords lie so that every 23-bit word is within three bits of exactly one
of them. Two words that differ in at most two bits therefore have a word between them, at
most one bit from each, and share the codeword nearest to it.
"""

from __future__ import annotations

import numpy as np

BITS = 23
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainders(words: np.ndarray) -> np.ndarray:
    """Each word's remainder after division by the generator polynomial: 11 bits, zero for codewords."""
    rest = words.astype(np.int64)
    for bit in range(BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << bit - 11, 0)
    return rest


def _corrections() -> np.ndarray:
    """For each remainder, the pattern of at most three wrong bits that causes it."""
    one = 1 << np.arange(BITS)
    two = (one[:, None] ^ one).ravel()
    patterns = np.unique(np.concatenate([[0], one, two, (two[:, None] ^ one).ravel()]))
    table = np.zeros(2048, dtype=np.int64)
    table[_remainders(patterns)] = patterns
    return table


_REMAINDER_LOW, _REMAINDER_HIGH = _remainders(np.arange(4096)), _remainders(np.arange(2048) << 12)
_CORRECTION = _corrections()


def nearest(words: np.ndarray) -> np.ndarray:
    """The index (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ _CORRECTION[_REMAINDER_LOW[words & 4095] ^ _REMAINDER_HIGH[words >> 12]]) >> 11


def keys(words: np.ndarray) -> np.ndarray:
    """Per word a row of six codeword indices: those nearest to it or to a word one bit away.

    There are one or six such codewords; a single one is repeated. Words that differ in at
    most two bits share an index.
    """
    around = words[:, None] ^ np.concatenate([[0], 1 << np.arange(BITS)])
    found = np.sort(nearest(around), axis=1)
    first = np.ones(found.shape, dtype=bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    order = np.argsort(~first, axis=1, kind="stable")[:, :6]
    distinct = np.take_along_axis(found, order, axis=1)
    return np.where(np.take_along_axis(first, order, axis=1), distinct, distinct[:, :1])
