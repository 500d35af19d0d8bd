"""Alignment of two tokenizers over a corpus: which tokens of one stand where tokens of the other do.

Both tokenizers cut the same bytes. Where tokens of both end, the text falls into groups; two
tokens are linked where their bytes overlap. How often two ids are linked in the corpus tells
which id of the one vocabulary stands best for an id of the other.

Copies of a text align alike, so the corpus is shuffled by full text, each distinct text is
tokenized and aligned once, and its links count as often as the text occurs. Within a text, tokens
of both end before every space between two words, so equal words are aligned once, too.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress, groupby
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gaugeworks.llm.bpe import byte_characters, character_ranges
from gaugeworks.llm.corpus import corpus_table
from gaugeworks.llm.word_memory import WHITE_SPACE, WordMemory, cut_batches, joined_batches, limits_of
from gaugeworks.session import new_warehouse

#: A link is one number: the first vocabulary's id times this, plus the second one's id.
LINK_BASE = 2**32
#: A text that holds more than this share of all rows is joined by broadcast; fewer than 1000 can.
HOT_SHARE = 0.001
#: A link with more than this share of all links has its count sent to every task; fewer than 500,000 can.
FREQUENT_SHARE = 2e-6

#: Texts are aligned in batches of about this many bytes; links and groups take several times as much.
BATCH_BYTES = 2 << 20
#: Distinct words that a worker remembers before it starts afresh.
_REMEMBERED = 150_000
#: Flags in the lowest bits of a remembered link: tokens of the first, of the second tokenizer end with it.
_FIRST_ENDS, _SECOND_ENDS = 2, 1
_INNER_SPACE = re.compile(f"(?<=[^{WHITE_SPACE}]) (?=[^{WHITE_SPACE}])")
_OTHER_SPACE = f"^ | $| [{WHITE_SPACE}]|[{WHITE_SPACE}] ".encode().decode("unicode_escape")


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE file (JSON) and a SentencePiece model, as sent to the workers."""

    byte_level: str
    pieces: bytes
    letters: str
    digits: str


def tokenizer_pair(byte_level: str | None = None, pieces: str | None = None) -> TokenizerPair:
    """Read both files, by default byte_bpe_50k.json and piece_bpe_32k.model in $TOKENIZER_DIR.

    The byte-level vocabulary must number its tokens in the order of its merge rules, and no piece
    may hold a space behind another character.
    """
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    model = json.loads(definition)["model"]
    made = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if made != sorted(made):
        raise ValueError("the byte-level tokens are not numbered in the order of the merge rules")
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        proto = f.read()
    processor = SentencePieceProcessor(model_proto=proto)
    if any(re.search("[^▁]▁", processor.id_to_piece(i)) for i in range(processor.get_piece_size())):
        raise ValueError("a piece reaches across two words")
    return TokenizerPair(definition, proto, character_ranges("L"), character_ranges("N"))


def _words(texts: pa.Array) -> pa.ListArray:
    """Each text cut at its single spaces between two words."""
    if pc.any(pc.match_substring_regex(texts, _OTHER_SPACE)).as_py():
        return pa.array([*map(_INNER_SPACE.split, texts.to_pylist())], pa.list_(pa.string()))
    return pc.split_pattern(texts, " ")


def _joined(limits: np.ndarray, strings: pa.Array, separator: str) -> pa.Array:
    """The strings between each two limits as one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(limits, pa.int32()), strings), separator)


def _before(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place, the end included."""
    return np.concatenate([[0], np.cumsum(flags)])


class _Aligner:
    """Tokenizes texts both ways and finds groups and links, for a whole batch at a time."""

    def __init__(self, pair: TokenizerPair):
        definition = json.loads(pair.byte_level)
        special = {t["content"] for t in definition["added_tokens"]}
        byte_of = {c: b for b, c in byte_characters().items()}
        tokens = {bytes(map(byte_of.__getitem__, t)): i for t, i in definition["model"]["vocab"].items() if t not in special}
        letter, digit = f"[{pair.letters}]", f"[{pair.digits}]"
        pattern = rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{pair.letters}{pair.digits}]+|\s+(?!\S)|\s+"
        self._first = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=tokens, special_tokens={})
        self._first_sizes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        self._first_sizes[[*tokens.values()]] = [*map(len, tokens)]

        self._second = SentencePieceProcessor(model_proto=pair.pieces)
        ids = range(self._second.get_piece_size())
        names = [self._second.id_to_piece(i) for i in ids]
        self._second_bytes = [
            bytes([int(n[3:5], 16)]) if self._second.is_byte(i) else n.replace("▁", " ").encode()
            for i, n in zip(ids, names)
        ]
        self._second_sizes = np.array([*map(len, self._second_bytes)], dtype=np.int64)
        self._known = WordMemory(self._overlaps, _REMEMBERED, np.int64)

    def _first_tokens(self, words: list[str]) -> np.ndarray:
        """The first tokenizer's ids of all words. It cuts before a space between words, so they are encoded in one go."""
        ids = []
        for apart, run in groupby(words, lambda w: w[0].isspace() or w[-1].isspace()):
            ids += [self._first.encode_ordinary(f" {t}") for t in (run if apart else [" ".join(run)])]
        return np.fromiter(chain.from_iterable(ids), dtype=np.int64)

    def _overlaps(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The links of distinct words, with flags, and how many each has: none if its pieces do not spell it."""
        pieces = self._second.encode(words, num_threads=1)
        whole = [f" {w}".encode() for w in words]
        spelt = [b"".join(map(self._second_bytes.__getitem__, p)) for p in pieces]
        good = np.fromiter(map(eq, whole, spelt), dtype=bool, count=len(words))
        counts = np.zeros(len(words), dtype=np.int64)
        a = self._first_tokens([*compress(words, good)])
        b = np.fromiter(chain.from_iterable(compress(pieces, good)), dtype=np.int64)

        # Places in the joined bytes of all words; a word's end is an end of both its last tokens.
        word_ends = np.cumsum([*map(len, compress(whole, good))], dtype=np.int64)
        flags = np.zeros(word_ends[-1] + 1 if len(word_ends) else 1, dtype=np.uint8)
        flags[np.cumsum(self._first_sizes[a])] = _FIRST_ENDS
        flags[np.cumsum(self._second_sizes[b])] += _SECOND_ENDS
        ends = np.flatnonzero(flags)
        flags = flags[ends].astype(np.int64)
        # Between two neighbouring ends lies exactly one overlap of two tokens.
        at_a, at_b = (_before(flags & f > 0)[:-1] for f in (_FIRST_ENDS, _SECOND_ENDS))
        counts[good] = np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0)
        return 4 * (a[at_a] * LINK_BASE + b[at_b]) + flags, counts

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Token counts, groups and links of every text; none where the pieces do not spell the text."""
        words = _words(texts.fill_null(""))
        each = words.flatten().dictionary_encode()
        found, limits = self._known.tokens(each.dictionary)
        which, text_limits = each.indices.to_numpy(), limits_of(words)
        has_links = np.diff(limits) > 0
        whole = np.diff(_before(~has_links[which])[text_limits]) == 0

        ends_a, ends_b = found & _FIRST_ENDS > 0, found & _SECOND_ENDS > 0
        groups = self._groups(found, limits, ends_a, ends_b)
        of_words = [np.diff(_before(f)[limits]) for f in (ends_a, ends_b, ends_a & ends_b)]
        n_a, n_b, n_groups = (np.diff(_before(n[which])[text_limits]) * whole for n in of_words)

        # The links of whole texts: those of their words, one after another.
        kept = np.repeat(whole, np.diff(text_limits))
        starts, lengths = limits[:-1][which], np.diff(limits)[which] * kept
        places = _before(lengths)
        links = found[np.repeat(starts - places[:-1], lengths) + np.arange(places[-1])] >> 2
        return {
            "n_a": pa.array(n_a),
            "n_b": pa.array(n_b),
            "n_groups": pa.array(n_groups),
            "groups": pc.if_else(pa.array(whole), _joined(text_limits, groups.take(each.indices), ";"), ""),
            "links": pa.ListArray.from_arrays(pa.array(places[text_limits], pa.int32()), pa.array(links)),
        }

    @staticmethod
    def _groups(found: np.ndarray, limits: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> pa.Array:
        """The groups of every word as text."""
        shared = ends_a & ends_b
        group_ends = np.flatnonzero(shared) + 1
        sides = []
        for ends, ids in ((ends_a, found // (4 * LINK_BASE)), (ends_b, (found >> 2) % LINK_BASE)):
            inner = np.concatenate([[0], _before(ends)[group_ends]])
            sides.append(_joined(inner, pa.array(ids[ends]).cast(pa.string()), ","))
        return _joined(_before(shared)[limits], pc.binary_join_element_wise(*sides, "|"), ";")


@lru_cache(maxsize=1)
def _aligner(pair: TokenizerPair) -> _Aligner:
    return _Aligner(pair)


def align(df: DataFrame, text: str = "text", pair: TokenizerPair | None = None) -> DataFrame:
    """Add the alignment of column ``text``: ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    ``groups`` lists, in order, the ids of both tokenizers between two shared ends, as in
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds one number per overlap (see ``LINK_BASE``). Special tokens written in a text
    are plain text, and the text is read with one space before it. Null and empty texts, and
    those that the pieces do not spell byte for byte, have no tokens. Existing columns of the
    added names are replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(pair or tokenizer_pair())
    whole = df.drop("n_a", "n_b", "n_groups", "groups", "links")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(sent.value)
        for part in joined_batches(cut_batches(parts, BATCH_BYTES), BATCH_BYTES):
            added = aligner.align(part.column(text))
            yield pa.RecordBatch.from_arrays([*part.columns, *added.values()], names=[*part.schema.names, *added])
            # Arrow keeps freed memory, and a worker stays when its task has ended.
            pa.default_memory_pool().release_unused()

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.schema)
    added = "n_a long, n_b long, n_groups long, groups string, links array<long>"
    return whole.mapInArrow(batches, f"{columns}, {added}")


def link_counts(links: DataFrame) -> DataFrame:
    """Every linked pair of ids: ``link``, ``count`` and whether it is its second id's ``best``, ties included.

    ``links`` has one row per text: ``links`` and ``copies``, the number of times the text occurs.
    """
    counts = links.select("copies", F.explode("links").alias("link")).groupBy("link").agg(F.sum("copies").alias("count"))
    counts = counts.withColumn("second", F.col("link") % LINK_BASE)
    most = counts.groupBy("second").agg(F.max("count").alias("most"))
    return counts.join(most, "second").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def _link_sums(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Per text: how many of its links are ``best``, and the counts of its links added up.

    Counts of frequent links go to every task; only texts' rare links are shuffled to theirs.
    """
    all_links = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") > all_links * FREQUENT_SHARE
    each = texts.select("text_key", F.explode("links").alias("link"))
    sent = F.broadcast(counts.where(frequent))
    rare = each.join(sent, "link", "left_anti").join(counts.where(~frequent), "link")

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("text_key").agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))

    both = summed(each.join(sent, "link")).unionByName(summed(rare))
    return both.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_measures(docs: DataFrame, path: str, pair: TokenizerPair | None = None) -> DataFrame:
    """How the two tokenizers agree on each document of ``docs`` (``doc_id``, ``text``).

    Per document: its numbers of tokens, groups and links, a digest of the groups, ``n_best`` (links
    whose pair is the most frequent one of its second id in the corpus) and ``count_sum`` (the
    corpus-wide counts of its links, added up). A document without tokens has zeros and an
    empty digest. Repeated doc_ids keep a row each; other columns are left out. Tables made on the way are written under ``path``.
    """
    spark = docs.sparkSession
    has_text = F.length("text") > 0
    keyed = docs.select("doc_id", F.when(has_text, F.sha2("text", 256)).alias("text_key"))
    distinct = docs.where(has_text).groupBy("text").agg(F.count("*").alias("copies"))
    align(distinct, pair=pair).select(
        F.sha2("text", 256).alias("text_key"), "copies", "n_a", "n_b", "n_groups", "links",
        F.size("links").cast("long").alias("n_links"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
    ).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    link_counts(texts).write.parquet(f"{path}/link_counts")
    sums = _link_sums(texts, spark.read.parquet(f"{path}/link_counts"))
    texts.drop("links").join(sums, "text_key", "left").write.parquet(f"{path}/measures")
    measures = spark.read.parquet(f"{path}/measures")

    hot = F.col("copies") > (measures.agg(F.sum("copies")).first()[0] or 0) * HOT_SHARE
    tried = keyed.join(F.broadcast(measures.where(hot)), "text_key", "left")
    waits = F.col("text_key").isNotNull() & F.col("copies").isNull()
    rest = tried.where(waits).select("doc_id", "text_key").join(measures.where(~hot), "text_key")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return tried.where(~waits).unionByName(rest).select(
        "doc_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align both default tokenizers over all documents; one row of measures per document."""
    return alignment_measures(corpus_table(spark, folder, "documents"), new_warehouse(spark, "alignment"))
