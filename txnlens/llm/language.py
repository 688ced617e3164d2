"""Language identification from character n-grams.

A document becomes a TF-IDF vector of hashed 1- to 3-character n-grams. A sparse
multinomial logistic regression scores it: follow-the-regularised-leader with L1 and L2
penalties keeps only the n-grams that tell languages apart. A temperature fitted on
rows set aside turns the scores into calibrated probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.folds import about_of_each, held_out
from txnlens.llm.textmap import map_texts
from txnlens.sources.tables import read_table

LETTER = re.compile(r"[^\W\d_]")
UNDETERMINED = "und"
N_GRAMS = 1 << 15
SIZES = (1, 2, 3)
#: Odd multipliers, one per place in an n-gram, that spread n-grams over 32 bits.
SPREAD = np.array([2654435761, 2246822519, 3266489917], np.uint32)
#: Characters read at once; longer texts are read in such stretches to bound memory.
STRETCH = 1 << 20


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the whole lower-cased text, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    total = np.zeros(N_GRAMS, np.int64)
    for size in SIZES:
        for begin in range(0, max(0, len(codes) - size + 1), STRETCH):
            part = codes[begin : begin + STRETCH + size - 1]
            mixed = np.full(len(part) - size + 1, size, np.uint32)
            for k in range(size):
                mixed += part[k : len(part) - size + 1 + k] * SPREAD[k]
            total += np.bincount((mixed * SPREAD[0]) >> np.uint32(17), minlength=N_GRAMS)
    found = np.flatnonzero(total)
    return found, total[found]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # n-gram by language
    temperature: float

    def vector(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[grams]
        return values / max(1e-9, float(np.sqrt(values @ values)))

    def probabilities(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.vector(grams, counts) @ self.weights[grams] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        p = self.probabilities(*gram_counts(text))
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` under which the true ``labels`` are likeliest."""
    if not len(scores):
        return 1.0
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 120), key=loss))


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], n_labels: int, alpha: float, l1: float, l2: float, epochs: int, seed: int) -> np.ndarray:
    """Weights of a multinomial regression over sparse rows ``(indices, values, label)``, by FTRL-proximal steps."""
    z, n = np.zeros((N_GRAMS, n_labels)), np.zeros((N_GRAMS, n_labels))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            w = leader(z[at], n[at])
            error = softmax(values @ w)
            error[label] -= 1
            slope = values[:, None] * error
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha
            z[at] += slope - step * w
            n[at] += slope**2
    return leader(z, n)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and for each hashed n-gram the number of texts that have it, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = 0, np.zeros(N_GRAMS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                rows += 1
                found[gram_counts(text.as_py())[0]] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at]), pa.array([rows, *found[at]])], names=["gram", "n"])

    sums = texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    df = np.zeros(N_GRAMS + 1)
    for row in sums.collect():  # at most one row for each of N_GRAMS
        df[row["gram"]] = row["n"]
    return int(df[-1]), df[:-1]


def fit_language_model(labelled: DataFrame, sample_rows: int = 6000, alpha: float = 0.5, l1: float = 0.02, l2: float = 0.01, epochs: int = 3, seed: int = 7) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``.

    Document frequencies come from all rows. The regression is fitted on about
    ``sample_rows`` of them, chosen by id, with more of languages that would be rare among them; every fifth sets the
    temperature only, but never the first of its language. Rows with a null language or without a letter
    teach nothing; without any other row, the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rows, df = document_frequencies(labelled)
    idf = np.log((1 + rows) / (1 + df)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [(gram_counts(t.as_py()) if LETTER.search(t.as_py()) else ([], [])) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([np.asarray(g, np.int32).tobytes() for g, _ in grams]), pa.array([np.asarray(c, np.int32).tobytes() for _, c in grams])],
                names=["doc_id", "lang", "grams", "counts"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        taught = sorted((row for row in rows if row[2]), key=lambda row: row[:3])
        languages = sorted({lang for _, lang, _, _ in taught})
        model, examples = LanguageModel(languages, idf, np.zeros((N_GRAMS, len(languages))), 1.0), []
        for _, lang, grams, counts in taught:
            at = np.frombuffer(grams, np.int32)
            examples.append((at, model.vector(at, np.frombuffer(counts, np.int32)).astype(np.float32), languages.index(lang)))
        firsts = {label: i for i, (_, _, label) in reversed(list(enumerate(examples)))}
        apart = [len(examples) >= 50 and i % 5 == 0 and firsts[x[2]] != i for i, x in enumerate(examples)]
        aside = [x for x, out in zip(examples, apart) if out]
        learnt = [x for x, out in zip(examples, apart) if not out]
        weights = follow_the_leader(learnt, len(languages), alpha, l1, l2, epochs, seed)
        scores = np.array([values @ weights[at] for at, values, _ in aside])
        temperature = best_temperature(scores, np.array([label for _, _, label in aside], int))
        yield pa.RecordBatch.from_arrays([pa.array([languages], pa.list_(pa.string())), pa.array([weights.tobytes()]), pa.array([temperature])], names=["languages", "weights", "temperature"])

    id_type = labelled.schema["doc_id"].dataType.simpleString()
    sample = about_of_each(labelled, sample_rows, "lang").mapInArrow(features, f"doc_id {id_type}, lang string, grams binary, counts binary")
    # The sample has a bounded size, so one task can learn from it; the session only gets the weights.
    found = sample.repartition(1).mapInArrow(fit, "languages array<string>, weights binary, temperature double").first()
    if found is None:
        return LanguageModel([], idf, np.zeros((N_GRAMS, 0)), 1.0)
    return LanguageModel(list(found["languages"]), idf, np.frombuffer(found["weights"]).reshape(N_GRAMS, -1), found["temperature"])


def identify_language(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and its probability ``score`` for every whole text.

    Null texts and texts without a letter are ``und`` with score 0. Repeated rows each get their own result.
    """
    return map_texts(docs, lambda: model.predict, {"lang_pred": "string", "score": "double"}, keep)


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, so that a language can be told at all."""
    found = map_texts(docs, lambda: lambda text: (bool(text and LETTER.search(text)),), {"has_letter": "boolean"}, keep=docs.columns)
    return found.where("has_letter").select(docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which language is each document written? Learnt from the languages given for four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
