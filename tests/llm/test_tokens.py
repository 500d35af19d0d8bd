"""Encoding equals the tokenizer library's, and stored tokens read back whole."""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeworks.llm import bpe, token_store
from gaugeworks.llm.corpus import batch_rows

DEFINITION = bpe.tokenizer_definition()
LIBRARY, OWN = Tokenizer.from_str(DEFINITION), bpe.Vocabulary(json.loads(DEFINITION))
TEXTS = [None, "", " \n", "The cat's 12 hats!", "<|endoftext|>a<|endoftext|>", "ΟΔΟΣ Straße", "a\x1cb\x85c", "ab" * 5000, "the the"]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from("abcdethingßé' \t!<|>")), max_size=60))
def test_any_text_is_encoded_as_by_the_library(text):
    ids, limits = OWN.encode([text])
    assert ids.tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
    assert limits.tolist() == [0, len(ids)]


@pytest.fixture
def documents(spark):
    batch_rows(spark, 4)
    rows = [(n, t, "x") for n, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


def test_round_trip_keeps_all_rows(documents):
    rows = bpe.tokenized_documents(documents).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        want = LIBRARY.encode(row["text"] or "", add_special_tokens=False)
        assert row["token_ids"] == want.ids
        assert row["decoded"] == LIBRARY.decode(want.ids, skip_special_tokens=False)
    assert bpe.tokenized_documents(documents.limit(0)).count() == 0


def test_stored_tokens_read_back_in_order(spark, documents, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    token_store.write_tokens(documents, path)
    rows = sorted(token_store.stored_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    start = 0
    for row in rows:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        ids = [*LIBRARY.encode(text, add_special_tokens=False).ids, token_store.END_ID]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_files_follow_each_other_by_number(spark, tmp_path):
    for number, doc_id in ((99_999, 1), (100_000, 2), (100_001, 3)):
        rows = pa.table({"doc_id": [doc_id], "token_ids": pa.array([[7] * doc_id], pa.list_(pa.int32()))})
        pq.write_table(rows, tmp_path / f"part-{number}-x.parquet")
    rows = token_store.stored_documents(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["start"]) for r in rows) == [(1, 0), (2, 1), (3, 3)]
