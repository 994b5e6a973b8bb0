"""Document quality scores from random-indexing word vectors and a small neural network."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwatch.llm.common import saved

# Labelled documents the classifier is fitted on at most, picked by a hash of the id.
FIT_DOCUMENTS = 20_000
DIMENSIONS = 48
WORD_SLOTS = 1 << 14
NONZERO = 6
WINDOW = 2
HIDDEN = 32
WEIGHT_DECAY = 1e-4
KEEP_SCORE = 0.3
TEXT_BLOCK = 1 << 20

_WORD = re.compile(r"\w+|[^\w\s]+")
_INDEX_COLUMNS = [f"v{i}" for i in range(DIMENSIONS)]


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _words(text: str) -> Iterator[list[str]]:
    """Words and runs of signs, in blocks that bound memory for very long texts."""
    for start in range(0, len(text), TEXT_BLOCK):
        yield _WORD.findall(text, start, start + TEXT_BLOCK)


def _slot(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % WORD_SLOTS


def index_vectors() -> np.ndarray:
    """The fixed sparse random vector of every word slot: a few entries of +1 or -1."""
    draw = np.random.default_rng(1)
    vectors = np.zeros((WORD_SLOTS, DIMENSIONS))
    places = draw.random((WORD_SLOTS, DIMENSIONS)).argsort(axis=1)[:, :NONZERO]
    np.put_along_axis(vectors, places, draw.choice([-1.0, 1.0], (WORD_SLOTS, NONZERO)), axis=1)
    return vectors


def _context_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word slot, the sum of the index vectors of the words around its uses."""
    index, sums = index_vectors(), np.zeros((WORD_SLOTS, DIMENSIONS))
    for batch in batches:
        for text in batch.text:
            for words in _words(text or ""):
                if not words:
                    continue
                slots = np.fromiter(map(_slot, words), np.int64, len(words))
                own, around = index[slots], np.zeros((len(slots), DIMENSIONS))
                for gap in range(1, WINDOW + 1):
                    around[gap:] += own[:-gap]
                    around[:-gap] += own[gap:]
                order = np.argsort(slots, kind="stable")
                used, starts = np.unique(slots[order], return_index=True)
                sums[used] += np.add.reduceat(around[order], starts)
    used = np.flatnonzero(sums.any(axis=1))
    yield pd.DataFrame(sums[used], columns=_INDEX_COLUMNS).assign(slot=used)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """One unit vector per word slot, learned from all of ``texts`` (text).

    Each partition sends at most one partial row per slot. The sums are whole
    numbers, so they do not depend on the order of addition.
    """
    parts = texts.select("text").mapInPandas(
        _context_sums, ", ".join(f"{c} double" for c in _INDEX_COLUMNS) + ", slot long")
    rows = parts.groupBy("slot").agg(*[F.sum(c).alias(c) for c in _INDEX_COLUMNS]).toPandas()
    context = np.zeros((WORD_SLOTS, DIMENSIONS))
    context[rows.slot.values] = rows[_INDEX_COLUMNS].values
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1.0)
    own = index_vectors()
    vectors = context + own / np.linalg.norm(own, axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of a text, log repeats of a word, log word count; zeros if empty."""
    counts: Counter[str] = Counter()
    for words in _words(text or ""):
        counts.update(words)
    out = np.zeros(DIMENSIONS + 2)
    if counts:
        slots = np.fromiter(map(_slot, counts), np.int64, len(counts))
        uses = np.fromiter(counts.values(), float, len(counts))
        out[:DIMENSIONS] = uses @ vectors[slots] / uses.sum()
        # A mean hides how often words come back, which tells lists of repeats from prose.
        out[DIMENSIONS] = np.log(uses @ uses / uses.sum())
        out[DIMENSIONS + 1] = np.log1p(uses.sum())
    return out


@dataclass
class QualityModel:
    """Word vectors, input scaling, two layers of weights and the calibrating temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def scaled(self, inputs: np.ndarray) -> np.ndarray:
        """Inputs in spreads from the mean, cut at three so that odd texts cannot run away."""
        return np.clip((inputs - self.mean) / self.spread, -3, 3)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(self.scaled(inputs) @ w1 + b1) @ w2 + b2

    def scores(self, texts) -> np.ndarray:
        inputs = np.array([pooled(t, self.vectors) for t in texts]).reshape(-1, DIMENSIONS + 2)
        return _sigmoid(self.logits(inputs) / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def fit_network(inputs: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                calibrate: np.ndarray, steps: int = 1500) -> QualityModel:
    """Train on the rows not marked ``calibrate``; pick the temperature on those marked."""
    if not len(inputs) or calibrate.all():
        calibrate = np.zeros(len(inputs), bool)
    x, y = inputs[~calibrate], labels[~calibrate].astype(float)
    width = inputs.shape[1]
    draw = np.random.default_rng(7)
    layers = [draw.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN),
              draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    if not len(x):
        return QualityModel(vectors, np.zeros(width), np.ones(width), [0 * w for w in layers])
    model = QualityModel(vectors, x.mean(axis=0), x.std(axis=0) + 1e-3, layers)
    x = model.scaled(x)
    first, second = [0 * w for w in layers], [0 * w for w in layers]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(x), 256)
        w1, b1, w2, b2 = layers
        hidden = np.tanh(x[rows] @ w1 + b1)
        error = (_sigmoid(hidden @ w2 + b2) - y[rows]) / len(rows)
        back = np.outer(error, w2) * (1 - hidden ** 2)
        slopes = [x[rows].T @ back + WEIGHT_DECAY * w1, back.sum(0), hidden.T @ error + WEIGHT_DECAY * w2,
                  np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i] -= 0.01 * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if calibrate.any():
        logits = model.logits(inputs[calibrate])
        model.temperature = float(min(np.geomspace(0.25, 8, 61),
                                      key=lambda t: _log_loss(logits / t, labels[calibrate])))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> QualityModel:
    """Fit the classifier on up to ``limit`` labelled documents that are not held out.

    The word vectors need no labels and come from the texts of all documents.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
                           & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<double>")
    def pool(texts: pd.Series) -> pd.Series:
        return pd.Series([pooled(t, shared.value) for t in texts], dtype=object)

    rows = (sample.select("doc_id", "quality", pool("text").alias("inputs"))
            .toPandas().sort_values("doc_id", ignore_index=True))
    inputs = np.array(rows.inputs.tolist(), float).reshape(-1, DIMENSIONS + 2)
    calibrate = np.array([zlib.crc32(str(d).encode()) % 5 == 4 for d in rows.doc_id], bool)
    return fit_network(inputs, rows.quality.values, vectors, calibrate)


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """The probability that a text is good, from 0 to 1; any text gets one.

    Only the text is read: null counts as empty, and an empty text gets the
    network's answer to all-zero inputs.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts), dtype=float)

    return score(text)
