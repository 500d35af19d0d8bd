"""Language identification with a small convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows of a text; the highest
response of each filter feeds a softmax over languages. Every window of a text votes with its
length. The network is trained in numpy on labelled texts and sent to the workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gaugeworks.llm.corpus import corpus_table

UNKNOWN = "und"
WINDOW = 512
WIDTHS, FILTERS = (2, 3, 4), 16
#: The network learns from about this many labelled texts a language, and this many characters of each.
TEXTS, CHARACTERS = 800, 1500
EPOCHS, BATCH, RATE = 8, 64, 0.01


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-padded windows of all texts, the text each belongs to, and their lengths."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], dtype=np.int64)
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.clip(np.array([*map(len, texts)])[owner] - nth * WINDOW, 0, WINDOW)
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW), owner, lengths


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class Network:
    """Languages, one filter table per width (offset, byte, filter), and the output layer."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        # For prediction, the responses to every pair of bytes are added up beforehand.
        two = [[(t[k][:, None] + t[k + 1]).reshape(65536, -1) for k in range(0, len(t) - 1, 2)] for t in self.filters]
        self._pairs = two

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The languages' probabilities for each window."""
        out = []
        for some in np.array_split(windows, max(1, len(windows) // 64)):
            pairs = some[:, :-1].astype(np.intp) << 8 | some[:, 1:]
            pooled = []
            for table, sums in zip(self.filters, self._pairs):
                width, places = len(table), WINDOW - len(table) + 1
                response = sums[0].take(pairs[:, :places], axis=0)
                for n, more in enumerate(sums[1:], 1):
                    response += more.take(pairs[:, 2 * n : 2 * n + places], axis=0)
                if width % 2:
                    response += table[-1].take(some[:, width - 1 :], axis=0)
                pooled.append(response.max(axis=1))
            out.append(_softmax(np.concatenate(pooled, axis=1) @ self.output + self.bias))
        return np.concatenate(out)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each whole text; ``und`` and 0 without a letter or a language to choose."""
        named = [n for n, t in enumerate(texts) if t and self.languages and _has_letter(t)]
        best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if named:
            windows, owner, lengths = _windows([texts[n].lower().encode() for n in named])
            votes = np.zeros((len(named), len(self.languages)))
            np.add.at(votes, owner, self.probabilities(windows) * lengths[:, None])
            votes /= votes.sum(axis=1, keepdims=True)
            for n, vote in zip(named, votes):
                best[n], score[n] = self.languages[vote.argmax()], vote.max()
        return best, np.clip(score, 0, 1)


def train(texts: list[str], labels: list[str], seed: int = 7) -> Network:
    """Fit the network to labelled texts, whole and cut short, so that it also learns brief ones."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data = [(t.lower().encode(), languages.index(label)) for t, label in zip(texts, labels) if _has_letter(t)]
    for text, label in data[:]:
        start, size = random.integers(0, max(1, len(text) - 40)), random.integers(15, 120)
        data.append((text[start : start + size], label))
    filters = [random.normal(scale=0.1, size=(w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    output = random.normal(scale=0.1, size=(len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    weights = [*filters, output, np.zeros(len(languages), dtype=np.float32)]
    if not data:
        return Network([], *([weights[:3]]), weights[3], weights[4])
    windows, owner, lengths = _windows([t for t, _ in data])
    wanted = np.array([label for _, label in data])[owner]
    windows, wanted = windows[lengths >= 10], wanted[lengths >= 10]
    share = len(wanted) / np.maximum(np.bincount(wanted, minlength=len(languages)), 1) / len(languages)

    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        for chosen in np.array_split(random.permutation(len(windows)), -(-len(windows) // BATCH) or 1):
            x, y = windows[chosen], wanted[chosen]
            pooled, places = [], []
            for table in weights[:3]:
                span = WINDOW - len(table) + 1
                response = sum(table[k].take(x[:, k : k + span], axis=0) for k in range(len(table)))
                places.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
            features = np.concatenate(pooled, axis=1)
            error = _softmax(features @ weights[3] + weights[4])
            error[np.arange(len(y)), y] -= 1
            error *= share[y][:, None] / len(y)
            back = error @ weights[3].T
            gradients = []
            for n, (table, place) in enumerate(zip(weights[:3], places)):
                gradient = np.zeros_like(table)
                for k in range(len(table)):
                    at = np.take_along_axis(x, place + k, axis=1)
                    np.add.at(gradient[k], (at, np.arange(FILTERS)), back[:, n * FILTERS : (n + 1) * FILTERS])
                gradients.append(gradient)
            step += 1
            for w, g, m, s in zip(weights, [*gradients, features.T @ error, error.sum(axis=0)], mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Network(languages, weights[:3], weights[3], weights[4])


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Network:
    """Train on about ``TEXTS`` labelled rows a language, chosen by a hash of their key.

    Rows without a text or language are ignored. Only the sampled passages reach the driver.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {row[lang]: row["count"] for row in labelled.groupBy(lang).count().collect()}
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, TEXTS / n))])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < F.element_at(share, F.col(lang)) * 1_000_000
    start = F.pmod(F.xxhash64(F.lit("start"), key), F.greatest(F.length(text) - CHARACTERS, F.lit(1))) + 1
    passage = F.substr(text, start.cast("int"), F.lit(CHARACTERS))
    rows = sorted(map(tuple, labelled.where(drawn).select(passage, lang).collect()))
    return train([r[0] for r in rows], [r[1] for r in rows])


def identify(df: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``; only the text itself is looked at."""
    shared = df.sparkSession.sparkContext.broadcast(network)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            best, score = shared.value.predict(part.column(text).to_pylist())
            kept = part.drop_columns([text])
            yield kept.append_column("lang_pred", pa.array(best, pa.string())).append_column("score", pa.array(score))

    kept = df.drop("lang_pred", "score")
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return kept.mapInArrow(batches, StructType([*kept.drop(text).schema.fields, *added]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, having learnt from three quarters of the labelled ones.

    Documents whose crc32(doc_id as text) leaves remainder 2 by 4 are held out from learning.
    """
    documents = corpus_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = fit(documents.where(~held_out))
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), network)
