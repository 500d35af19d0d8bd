"""Byte-pair encoding and decoding of whole texts with a public word-end vocabulary.

Encoding speculates, then verifies. An automaton proposes the longest vocabulary entry at
each position of a word. A proposal equals what the merge rules would build exactly when no
rule joins pieces across any of its token boundaries before the tokens on both sides are
complete; this is tested for all new adjacent pairs at once with numpy. Only words with a
failing pair are merged step by step.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, cached_property, lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from gaugeworks.llm.corpus import corpus_table
from gaugeworks.llm.word_memory import WHITE_SPACE, WordMemory, split_words

_END = "</w>"
_TOKENS = ArrayType(IntegerType())
Batches = Iterator[pa.RecordBatch]
#: One character that stands for the end of a word inside the automaton; no byte maps to it.
_MARK = "\n"
#: Distinct words, and distinct pieces of them, that a worker remembers before it starts afresh.
_REMEMBERED = 300_000
_NEVER = 2**40


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


@cache
def character_ranges(kind: str) -> str:
    """All characters of a general category (L, N), as ranges for use within brackets.

    The tokenizer library says which they are: its Unicode version may not be another library's.
    Finding them takes seconds, so they are found once and sent to the workers.
    """
    characters = "".join(chr(n) for n in range(0x110000) if not 0xD800 <= n < 0xE000)
    runs = Split(Regex(rf"\p{{{kind}}}+"), "removed", invert=True).pre_tokenize_str(characters)
    return "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)


def _split_patterns(definition: dict) -> list[dict]:
    return [p["pattern"] for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]


class Vocabulary:
    """The vocabulary, merge rules and word memory of one tokenizer file (JSON, word-end BPE)."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self._split_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        pattern = _split_patterns(definition)[0]["Regex"].replace(r"\s", WHITE_SPACE)
        self._pieces = re.compile(f"{pattern}|{_MARK}")
        # Without the ranges beyond ASCII, the pattern is several times as fast.
        self._ascii_pieces = re.compile(re.sub(r"[^\x00-\x7f]-[^\x00-\x7f]", "", self._pieces.pattern))
        self._bytes = byte_characters() | {ord(_MARK): _MARK}
        ids = model["vocab"]
        self._ids = ids
        self._size = max(self.names) + 1

        # When each token is made, and of which parts; single bytes exist from the start.
        made = np.full(self._size, -1, dtype=np.int64)
        self._left = np.full(self._size, -1, dtype=np.int64)
        self._right = np.full(self._size, -1, dtype=np.int64)
        rules = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], dtype=np.int64).reshape(-1, 3)
        made[rules[:, 2]] = np.arange(len(rules))
        self._left[rules[:, 2]], self._right[rules[:, 2]] = rules[:, 0], rules[:, 1]
        self._made = made
        keys = rules[:, 0] * self._size + rules[:, 1]
        self._rule_order = np.argsort(keys)
        self._rule_keys = keys[self._rule_order]
        self._ranks, self._made_by = dict(zip(keys.tolist(), range(len(rules)))), rules[:, 2].tolist()

        self._fits: dict[int, bool] = {}
        self._known_pieces = WordMemory(self._piece_tokens, _REMEMBERED // 3)  # asked only for unknown words
        self._known_words = WordMemory(self._word_tokens, _REMEMBERED)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Finds the longest vocabulary entry at each position."""
        automaton = ahocorasick.Automaton()
        for text, i in self._ids.items():
            marked = text[: -len(_END)] + _MARK if text.endswith(_END) else text
            automaton.add_word(marked, (len(marked), i))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _own(self) -> np.ndarray:
        """Tokens that the rules build from their own text; only these may be proposed."""
        return self._builds_itself()

    def strings(self) -> list[str | None]:
        """Each token's own string by its id."""
        return [self.names.get(i) for i in range(self._size)]

    def _builds_itself(self) -> np.ndarray:
        """Whether each token is complete on its own: its two parts fit and were made before it."""
        own = np.ones(self._size, dtype=bool)
        for i in np.flatnonzero(self._made >= 0)[np.argsort(self._made[self._made >= 0])]:
            a, b = self._left[i], self._right[i]
            own[i] = own[a] and own[b] and max(self._made[a], self._made[b]) < self._made[i]
        rules = np.flatnonzero(self._made >= 0)
        first = self._first_crossing(self._left[rules], self._right[rules])
        own[rules] &= first == self._made[rules]
        return own

    def _first_crossing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the first rule that joins pieces across each boundary (left, right).

        Before a token is complete, the piece at its edge is a part of a part of it. A rule for two
        such edge pieces applies once both are made and while neither has been merged further. At
        equal ranks the leftmost pair goes first, so the left piece must still be free before its own
        next merge, while the right piece may be taken in the very step of its next merge.
        """
        never = np.int64(_NEVER)
        first = np.full(len(left), never)
        x, x_gone = left.copy(), np.full(len(left), never)
        while (x >= 0).any():
            y, y_gone = right.copy(), np.full(len(right), never)
            while (y >= 0).any():
                live = (x >= 0) & (y >= 0)
                key = np.where(live, x * self._size + y, -1)
                at = np.minimum(np.searchsorted(self._rule_keys, key), len(self._rule_keys) - 1)
                rank = np.where(live & (self._rule_keys[at] == key), self._rule_order[at], never)
                first = np.where((rank < x_gone) & (rank <= y_gone), np.minimum(first, rank), first)
                y_gone = np.where(y >= 0, self._made[y], y_gone)
                y = np.where(y >= 0, self._left[y], -1)
            x_gone = np.where(x >= 0, self._made[x], x_gone)
            x = np.where(x >= 0, self._right[x], -1)
        return first

    def _propose(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest-match tokens of all pieces, the piece of each token, and which pieces they cover whole."""
        found = [(end, length, token) for end, (length, token) in self._automaton.iter_long(_MARK.join([*pieces, ""]))]
        end, length, tokens = np.array(found, dtype=np.int64).reshape(-1, 3).T
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) + 1
        piece = np.searchsorted(np.cumsum(sizes), end, side="right")
        return tokens, piece, np.bincount(piece, weights=length, minlength=len(pieces)) == sizes

    def _verify(self, tokens: np.ndarray, piece: np.ndarray, fit: np.ndarray) -> np.ndarray:
        """Clear ``fit`` for pieces with a token or an adjacent pair that the merge rules would not leave."""
        fit[piece[~self._own[tokens]]] = False
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        pairs, which = np.unique(tokens[inner] * self._size + tokens[inner + 1], return_inverse=True)
        if len(self._fits) > _REMEMBERED:
            self._fits.clear()
        new = np.array([p for p in pairs.tolist() if p not in self._fits], dtype=np.int64)
        crossing = self._first_crossing(new // self._size, new % self._size)
        self._fits.update(zip(new.tolist(), (crossing == _NEVER).tolist()))
        good = np.fromiter(map(self._fits.__getitem__, pairs.tolist()), dtype=bool, count=len(pairs))
        fit[piece[inner[~good[which]]]] = False
        return fit

    def _merge(self, piece: str) -> list[int]:
        """The exact tokens of one piece: apply the lowest-ranked, leftmost rule until none is left."""
        parts = [*map(self._ids.__getitem__, piece[:-1]), self._ids[piece[-1] + _END]]
        if len(parts) > 100:
            return self._merge_long(parts)
        size, rank_of, made_by = self._size, self._ranks.get, self._made_by
        ranks = [rank_of(a * size + b, _NEVER) for a, b in pairwise(parts)]
        while ranks and (rank := min(ranks)) != _NEVER:
            at = ranks.index(rank)
            parts[at] = token = made_by[rank]
            del parts[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(token * size + parts[at + 1], _NEVER)
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] * size + token, _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same with a queue of rules and linked neighbours, so that time stays near the length."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        ranks = [_NEVER] * len(parts)
        waiting: list[tuple[int, int]] = []

        def look(at: int) -> None:
            right = after[at]
            ranks[at] = self._ranks.get(parts[at] * self._size + parts[right], _NEVER) if right >= 0 else _NEVER
            if ranks[at] != _NEVER:
                heappush(waiting, (ranks[at], at))

        for at in range(len(parts)):
            look(at)
        while waiting:
            rank, at = heappop(waiting)
            if ranks[at] != rank:
                continue  # one of the two parts has been merged since
            gone = after[at]
            parts[at], after[at], parts[gone], ranks[gone] = self._made_by[rank], after[gone], -1, _NEVER
            if after[at] >= 0:
                before[after[at]] = at
            look(at)
            if before[at] >= 0:
                look(before[at])
        return [p for p in parts if p >= 0]

    def in_byte_characters(self, pieces: list[str]) -> list[str]:
        """Each piece with one printable character per byte, as the vocabulary spells it."""
        return _MARK.join(pieces).encode().decode("latin-1").translate(self._bytes).split(_MARK)

    def _piece_tokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of distinct pieces; a mark has none."""
        marked = self.in_byte_characters(pieces)
        tokens, piece, fit = self._propose(marked)
        fit = self._verify(tokens, piece, fit)
        failing = np.flatnonzero(~fit)
        merged = [self._merge(marked[n]) for n in failing.tolist()]
        keep = fit[piece]
        tokens = np.concatenate([tokens[keep], np.array([*chain.from_iterable(merged)], dtype=np.int64)])
        piece = np.concatenate([piece[keep], np.repeat(failing, [*map(len, merged)])])
        return tokens[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))

    def _in_pieces(self, text: str) -> list[str]:
        """Words between marks, normalised and split as the tokenizer file says."""
        if text.isascii():
            return self._ascii_pieces.findall(text.lower())
        # Lower-case character by character: a final capital sigma has no form of its own here.
        return self._pieces.findall(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())

    def _word_tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of distinct words; special tokens written in them count as such."""
        if self._split_special.search(_MARK.join(words)):
            return self._special_tokens(words)
        pieces = [p for _, part in groupby(words, str.isascii) for p in self._in_pieces(_MARK.join([*part, ""]))]
        ends = np.flatnonzero(np.fromiter((p == _MARK for p in pieces), dtype=bool, count=len(pieces)))
        tokens, limits = self._known_pieces.tokens([p for p in pieces if p != _MARK])
        return tokens, np.diff(limits[ends - np.arange(len(ends))], prepend=0)

    def _special_tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        out = []
        for word in words:
            ids, at = [], 0
            for found in [*self._split_special.finditer(word), None]:
                part = word[at : found.start()] if found else word[at:]
                ids += self._known_pieces.tokens(self._in_pieces(part))[0].tolist()
                if found:
                    ids.append(self.special[found.group()])
                    at = found.end()
            out.append(ids)
        return np.array([*chain.from_iterable(out)], dtype=np.int64), np.array([*map(len, out)])

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in one array, and the limits between texts (from 0)."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        return self._known_words.of_texts(split_words(texts))


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(json.loads(definition))


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of the tokenizer file, by default word_bpe_49k.json in $TOKENIZER_DIR.

    Letters and digits are written out in its patterns, since libraries differ on what a letter is.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = json.load(f)
    for pattern in _split_patterns(definition):
        pattern["Regex"] = re.sub(r"\\p\{([LN])\}", lambda kind: character_ranges(kind[1]), pattern["Regex"])
    return json.dumps(definition)


def _encoder(definition: Broadcast, text: str, out: str) -> Callable[[Batches], Batches]:
    """Adds the token ids of column ``text`` to batches."""

    def batches(parts: Batches) -> Batches:
        vocabulary = _vocabulary(definition.value)
        for part in parts:
            ids, limits = vocabulary.encode(part.column(text))
            lists = pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, out])

    return batches


def _decoder(definition: Broadcast, ids: str, out: str) -> Callable[[Batches], Batches]:
    """Adds the text that the tokens in column ``ids`` spell to batches."""

    def batches(parts: Batches) -> Batches:
        names = pa.array(_vocabulary(definition.value).strings(), pa.string())
        for part in parts:
            lists = part.column(ids)
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            spelled = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts], dtype=np.int32)), names.take(lists.flatten()))
            yield part.append_column(out, pc.binary_join(spelled, " "))

    return batches


def encode(df: DataFrame, text: str = "text", out: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """Add ``out``: the token ids (array of int) of the whole text; a null or blank text has none.

    ``tokenizer`` is the path of a word-end BPE file; it is read once and sent to the workers
    (a few MB). Special tokens written in a text become their ids. An existing column ``out``
    is replaced.
    """
    definition = df.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    whole = df.drop(out)
    return whole.mapInArrow(_encoder(definition, text, out), StructType([*whole.schema.fields, StructField(out, _TOKENS)]))


def decode(df: DataFrame, ids: str = "token_ids", out: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """Add ``out``: the tokens' own strings joined by single spaces, special tokens included.

    This is how the tokenizer file decodes: it names no decoder, so word ends stay visible
    as ``</w>``. Null or empty ``ids`` give an empty text. An existing column ``out`` is replaced.
    """
    definition = df.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    whole = df.drop(out)
    return whole.mapInArrow(_decoder(definition, ids, out), StructType([*whole.schema.fields, StructField(out, StringType())]))


def tokenized_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The documents with ``token_ids`` and ``decoded``, the text as its tokens spell it.

    Both are made in one pass, so a task needs one Python worker and one copy of the vocabulary.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    encoded, decoded = _encoder(definition, "text", "token_ids"), _decoder(definition, "token_ids", "decoded")
    whole = docs.drop("token_ids", "decoded")
    added = [StructField("token_ids", _TOKENS), StructField("decoded", StringType())]
    return whole.mapInArrow(lambda parts: decoded(encoded(parts)), StructType([*whole.schema.fields, *added]))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; per document its token count and digests of ids and decoded text.

    ``ids_sha256`` is the digest of the decimal ids joined by one space, so two tokenizer
    versions can be compared without keeping the ids of a whole corpus.
    """
    return tokenized_documents(corpus_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
