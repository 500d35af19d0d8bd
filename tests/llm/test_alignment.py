"""Tokenizer alignment against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gaugeworks.llm import token_alignment
from gaugeworks.llm.bpe import byte_characters
from gaugeworks.llm.word_memory import cut_batches, joined_batches

TEXTS = [
    "The river rose quickly overnight.",
    "The river rose quickly overnight.",
    "Hochwasser überflutete die Straße, 12,5 cm!",
    " two  spaces\n\nand\ttabs ",
    "don't <|endoftext|> <s> </s>",
    "漢字と仮名 🌊🌊",
    "a▁b",  # the piece model reads this character as a space
    "\x00\x7f",
    "",
    None,
    "word " * 3000,
    "x" * 5000,
]


def _walk(a, b):
    """Groups and links of two lists of (id, bytes) that spell the same, token by token."""
    groups, links, i, j = [([a[0][0]], [b[0][0]])], [], 0, 0
    a_end, b_end = len(a[0][1]), len(b[0][1])
    while True:
        links.append((a[i][0], b[j][0]))
        both = a_end == b_end
        if both and i == len(a) - 1:
            return groups, links
        if both:
            groups.append(([], []))
        step_a, step_b = a_end <= b_end, b_end <= a_end
        if step_a:
            i += 1
            a_end += len(a[i][1])
            groups[-1][0].append(a[i][0])
        if step_b:
            j += 1
            b_end += len(b[j][1])
            groups[-1][1].append(b[j][0])


def _expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {c: b for b, c in byte_characters().items()}
    found = []
    for text in texts:
        found.append(None)
        if not text:
            continue
        encoded = first.encode(f" {text}", add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
        names = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        b = [(i, bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]
        whole = f" {text}".encode()
        if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
            found[-1] = (len(a), len(b), *_walk(a, b))
    counts = Counter(link for f in found if f for link in f[3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = []
    for f in found:
        if f is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = f
        ids = lambda part: ",".join(map(str, part))
        text = ";".join(f"{ids(a)}|{ids(b)}" for a, b in groups)
        n_best = sum(counts[k] == best[k[1]] for k in links)
        rows.append((n_a, n_b, len(groups), len(links), n_best, sum(counts[k] for k in links), hashlib.sha256(text.encode()).hexdigest()))
    return rows


def test_equals_a_token_by_token_walk(spark, scratch_dir):
    rows = [(n, t, "kept out") for n, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string")
    found = token_alignment.alignment_measures(docs, f"{scratch_dir}/alignment").orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == _expected(TEXTS)
    assert found[6]["n_a"] == 0


@pytest.mark.parametrize("hot_share", [0.0, 1.0])
def test_frequent_and_rare_texts_are_joined_alike(spark, scratch_dir, monkeypatch, hot_share):
    monkeypatch.setattr(token_alignment, "HOT_SHARE", hot_share)
    texts = ["same text"] * 20 + ["another one", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = token_alignment.alignment_measures(docs, f"{scratch_dir}/alignment").orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == _expected(texts)


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.alignment_measures(docs, f"{scratch_dir}/alignment").count() == 0


def test_large_batches_are_cut_before_they_are_aligned():
    texts = ["a" * n for n in range(1, 400)]
    whole = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    got = [*joined_batches(cut_batches(iter([whole]), 4000), 4000)]
    assert max(part.nbytes for part in got) < 8000
    assert [t for part in got for t in part.column("text").to_pylist()] == texts
