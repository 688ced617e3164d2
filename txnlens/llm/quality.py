"""Text quality from word vectors and a small neural network.

Random indexing gives every word a vector: each word (hashed to a row) has a fixed
sparse random mark, and a word's vector is the sum of the marks of the words next to it,
over the whole corpus. A document is the mean of its words' vectors. A two-layer
network in numpy scores it, and a temperature fitted on rows set aside calibrates the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.folds import about, held_out
from txnlens.llm.textmap import map_texts
from txnlens.sources.tables import read_table

WORDS = 1 << 14  # rows to which words are hashed
WIDTH = 64  # numbers in a word's vector
MARKS = 4  # places of a word's random mark that are not 0
#: Bytes read at once; longer texts are read in such stretches to bound memory.
STRETCH = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)

#: For each byte: 0 white space, 1 letters, digits and bytes of non-ASCII characters, 2 other signs.
KIND = np.array([0 if b in b" \t\n\v\f\r" else 1 if chr(b).isalnum() or b >= 128 else 2 for b in range(256)], np.uint8)
with np.errstate(over="ignore"):
    POWERS = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(STRETCH, BASE, np.uint64))), dtype=np.uint64)
    INVERSE = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(STRETCH, pow(int(BASE), -1, 1 << 64), np.uint64))), dtype=np.uint64)


def word_rows(text: str | None) -> Iterator[np.ndarray]:
    """The rows of a text's words in order, a stretch at a time. Runs of signs count as words, and case matters."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for begin in range(0, len(data), STRETCH):
        part = data[begin : begin + STRETCH]
        kind = KIND[part]
        edge = np.flatnonzero(np.diff(kind)) + 1
        starts, ends = np.concatenate(([0], edge)), np.concatenate((edge, [len(part)]))
        keep = kind[starts] > 0
        starts, ends = starts[keep], ends[keep]
        # A word's hash is a polynomial in its bytes, read off running sums and shifted back to its start.
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * POWERS[: len(part)], dtype=np.uint64)))
        yield (((sums[ends] - sums[starts]) * INVERSE[starts] * BASE) >> np.uint64(50)).astype(np.int64)


def marks(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of every word's random mark."""
    random = np.random.default_rng(seed)
    return random.integers(0, WIDTH, (WORDS, MARKS)), random.choice([-1.0, 1.0], (WORDS, MARKS))


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The vector of every word row, from the neighbours of all words in all ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = marks()
        total = np.zeros(WORDS * WIDTH)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def add() -> None:
            words, near = (np.concatenate(x) for x in zip(*waiting))
            for k in range(MARKS):
                total[:] += np.bincount(words * WIDTH + places[near, k], signs[near, k], WORDS * WIDTH)
            waiting.clear()

        size = 0
        for batch in batches:
            for text in batch.column(0):
                for rows in word_rows(text.as_py()):
                    waiting += [(rows[1:], rows[:-1]), (rows[:-1], rows[1:])]
                    size += 2 * len(rows)
                    if size > 1_000_000:
                        add()
                        size = 0
        if waiting:
            add()
        by_word = total.reshape(WORDS, WIDTH)
        used = np.flatnonzero(by_word.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(by_word[used, j]) for j in range(WIDTH))], names=["word", *(f"v{j}" for j in range(WIDTH))])

    columns = [f"v{j}" for j in range(WIDTH)]
    parts = texts.select("text").mapInArrow(run, ", ".join(["word long", *(f"{c} double" for c in columns)]))
    sums = parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns))
    vectors = np.zeros((WORDS, WIDTH))
    for row in sums.collect():  # at most WORDS rows
        vectors[row[0]] = row[1:]
    return (vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))).astype(np.float32)


def pooled(vectors: np.ndarray, text: str | None) -> np.ndarray:
    """The mean vector of a text's words; zeros without words."""
    total, n = np.zeros(WIDTH), 0
    for rows in word_rows(text):
        for begin in range(0, len(rows), 50_000):
            total += vectors[rows[begin : begin + 50_000]].sum(axis=0)
        n += len(rows)
    return total / max(1, n)


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]  # weights and offsets of the hidden layer, then of the output
    temperature: float

    def score(self, text: str | None) -> float:
        x = (pooled(self.vectors, text) - self.centre) / self.spread
        return float(logistic(outputs(self.layers, x[None])[0] / self.temperature))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def outputs(layers: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = layers
    return np.tanh(x @ w1 + b1) @ w2 + b2[0]


def train_network(x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, decay: float, seed: int) -> tuple[np.ndarray, ...]:
    """Fit the two layers by Adam steps on the logistic loss, in batches of 128 rows."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for begin in range(0, len(x), 128):
            at = order[begin : begin + 128]
            h = np.tanh(x[at] @ layers[0] + layers[1])
            error = (logistic(h @ layers[2] + layers[3][0]) - y[at]) / len(at)
            back = error[:, None] * layers[2] * (1 - h**2)
            slopes = [x[at].T @ back + decay * layers[0], back.sum(axis=0), h.T @ error + decay * layers[2], np.array([error.sum()])]
            step += 1
            for p, m, v, g in zip(layers, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, hidden: int = 32, epochs: int = 40, decay: float = 1e-4, seed: int = 3) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of the documents in ``docs``.

    Word vectors come from all of ``docs``. The network is fitted on about ``sample_rows`` labelled
    documents, chosen by id; every fifth sets the temperature only. Null labels teach nothing.
    Without labels, every text scores 0.5.
    """
    vectors = word_vectors(docs)
    # about() bounds the number of labels, so they may be broadcast.
    sample = about(labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IS NOT NULL"), sample_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([pooled(vectors, t.as_py()).tobytes() for t in batch.column(1)], pa.binary())], names=["doc_id", "quality", "x"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    quality_type = labels.schema["quality"].dataType.simpleString()
    rows = sorted((r["doc_id"], r["quality"], bytes(r["x"])) for r in labelled.mapInArrow(features, f"doc_id {id_type}, quality {quality_type}, x binary").collect())
    if not rows:
        return QualityModel(vectors, np.zeros(WIDTH), np.ones(WIDTH), (np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), np.zeros(1)), 1.0)
    x, y = np.array([np.frombuffer(r[2]) for r in rows]), np.array([float(r[1]) for r in rows])
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - centre) / spread
    aside = np.arange(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), bool)
    layers = train_network(x[~aside], y[~aside], hidden, epochs, decay, seed)
    z = outputs(layers, x[aside])
    loss = lambda t: -np.log(np.where(y[aside] > 0, logistic(z / t), logistic(-z / t)) + 1e-12).mean()
    temperature = float(min(np.geomspace(0.1, 20, 100), key=loss)) if aside.any() else 1.0
    return QualityModel(vectors, centre, spread, layers, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is of good quality.

    Null and empty texts are scored as texts without words. Repeated rows each get their own score.
    """
    return map_texts(docs, lambda: lambda text: (model.score(text),), {"score": "double"})


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """How good is each document, judged by the labels of four fifths of the labelled ones?"""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
