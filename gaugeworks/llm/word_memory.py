"""Token lists of distinct strings, found once and then looked up."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode white space, for use within brackets of a pattern.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE = re.compile(f"[{WHITE_SPACE}]+")


def split_words(texts: pa.Array) -> pa.ListArray:
    """The parts of each text between Unicode white space; those at its ends may be empty. A null text is empty."""
    texts = texts.fill_null("")
    # Arrow also splits at 1C-1F, which tokenizers do not take for white space.
    if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():
        return pa.array([*map(_SPACE.split, texts.to_pylist())], pa.list_(pa.string()))
    return pc.utf8_split_whitespace(texts)


def limits_of(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins among the entries of all lists, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])


def joined_batches(parts: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Join small batches until they hold ``size`` bytes, so that more texts share the work on each distinct word."""
    waiting, held = [], 0
    for part in parts:
        waiting.append(part)
        held += part.nbytes
        if held >= size:
            yield pa.concat_batches(waiting)
            waiting, held = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def cut_batches(parts: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Halve batches until they hold at most ``size`` bytes or one row, for work that takes many times a batch's memory."""
    for part in parts:
        if part.nbytes <= size or part.num_rows < 2:
            yield part
        else:
            half = part.num_rows // 2
            yield from cut_batches(iter((part.slice(0, half), part.slice(half))), size)


class WordMemory:
    """Remembers the tokens of up to ``most`` strings, then starts afresh.

    ``learn`` gives the tokens of a list of distinct strings: all tokens in one array, and how
    many each string has. It gets strings of ASCII characters only behind all others.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int, kind: type = np.int32):
        self._learn, self._most, self._kind = learn, most, kind
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._flat, self._ends = np.zeros(0, dtype=self._kind), np.zeros(1, dtype=np.int64)

    def _spans(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of each word start in ``_flat``, and how many there are. Each distinct word is looked up once."""
        if len(self._number) > self._most:
            self._forget()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        which = np.fromiter(map(self._number.get, distinct, repeat(-1)), dtype=np.int64, count=len(distinct))
        missing = np.flatnonzero(which < 0)
        if len(missing):
            plain = np.fromiter(map(str.isascii, distinct[missing]), dtype=bool, count=len(missing))
            missing = np.concatenate([missing[~plain], missing[plain]])
            new, numbers = distinct[missing].tolist(), len(self._number) + np.arange(len(missing))
            flat, counts = self._learn(new)
            self._number.update(zip(new, numbers.tolist()))
            self._flat = np.concatenate([self._flat, flat.astype(self._kind)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
            which[missing] = numbers
        starts, each = self._ends[which], words.indices.to_numpy()
        return starts[each], (self._ends[which + 1] - starts)[each]

    def _joined(self, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        limits = np.concatenate([[0], np.cumsum(lengths)])
        return self._flat[np.repeat(starts - limits[:-1], lengths) + np.arange(limits[-1])], limits

    def tokens(self, words: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in order, and the limits between them (from 0, one more than words)."""
        words = words if isinstance(words, pa.Array) else pa.array(words, pa.string())
        return self._joined(*self._spans(words.dictionary_encode()))

    def of_texts(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of texts, each given as its words, and the limits between texts."""
        tokens, limits = self.tokens(texts.flatten())
        return tokens, limits[limits_of(texts)]
