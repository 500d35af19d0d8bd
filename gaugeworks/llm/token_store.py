"""Token ids of a corpus as Parquet files that can be read selectively.

Documents lie in ascending doc_id order, their ids in a dictionary-encoded list column, their
numbers in delta-encoded columns. Row groups and pages are kept small and carry an index, so a
reader fetches only the pages of the documents or the metadata it asks for.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeworks.llm.bpe import Vocabulary, tokenizer_definition
from gaugeworks.llm.corpus import corpus_table, running_total
from gaugeworks.llm.word_memory import joined_batches
from gaugeworks.session import new_warehouse

END_ID = 1
#: Layout of the files: row groups of 32 MB, pages of at most 64 KB or 1000 rows.
LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
    "parquet.dictionary.page.size": str(4 << 20),
    "compression": "zstd",
}


class _LibraryVocabulary(Vocabulary):
    """Splits and remembers words as ``bpe`` does, but has the tokenizer library merge them.

    The library's whole-text calls also track the place of every character, which takes several
    times as long as its merging.
    """

    def __init__(self, definition: str):
        super().__init__(json.loads(definition))
        self._model = Tokenizer.from_str(definition).model

    def _piece_tokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [[t.id for t in self._model.tokenize(p)] for p in self.in_byte_characters(pieces)]
        return np.fromiter(chain.from_iterable(ids), dtype=np.int64), np.array([*map(len, ids)])


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> _LibraryVocabulary:
    return _LibraryVocabulary(definition)


def write_tokens(df: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the token ids of ``df`` (``doc_id``, ``text``) to a new folder ``path``.

    Files hold ``doc_id``, ``n_tokens`` and ``token_ids``, in ascending doc_id order within and
    across files (by number; null first). Every document ends with ``end_id``, also a null or
    blank one, which has no other token. ``tokenizer`` is the path of a tokenizer file that drops
    white space, by default word_bpe_49k.json in $TOKENIZER_DIR.
    """
    definition = df.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for part in joined_batches(parts):
            ids, limits = vocabulary.encode(part.column("text"))
            ids = np.insert(ids, limits[1:], end_id)
            limits += np.arange(len(limits))
            sizes = pa.array(np.diff(limits))
            ids = pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, ids], names=["doc_id", "n_tokens", "token_ids"])

    ordered = df.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = df.schema["doc_id"].dataType.simpleString()
    tokens = ordered.mapInArrow(batches, f"doc_id {kind}, n_tokens long, token_ids array<int>")
    tokens.write.options(**LAYOUT).parquet(path)


def _checksums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ids by the CRC-32 of their little-endian 32-bit form."""
    for part in parts:
        lists = part.column("token_ids")
        values, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
        yield part.drop_columns(["token_ids"]).append_column("ids_crc32", sums)


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    Files follow each other by the number in their name, rows by their place in the file.
    """
    files = spark.read.parquet(path)
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    rows = files.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        number.alias("_file"), F.col("_metadata.row_index").alias("_at"))
    kind = files.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, _file long, _at long, ids_crc32 long"
    found = rows.mapInArrow(_checksums, schema).checkpoint()
    return running_total(found, [], ["_file"], ["_at"], "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents to a new folder of the shared warehouse and describe them as read back."""
    path = new_warehouse(spark, "tokens")
    write_tokens(corpus_table(spark, folder, "documents"), path)
    return stored_documents(spark, path)
