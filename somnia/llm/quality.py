"""Text quality scores: random-indexing word vectors pooled per document, and a small network.

Word vectors need no labels: every word of a hashed vocabulary adds up the
sparse random vectors of its neighbours over the whole corpus.  A document is
the mean and the spread of its words' vectors.  A two-layer network learns the
labels from these, and its probabilities are calibrated by temperature.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.llm.tables import array_total
from somnia.llm.text import WORDS_AND_MARKS, hashed_words, mix

VOCABULARY_BITS = 14
DIMENSIONS = 32
NONZERO = 4
MAX_LABELLED = 20_000
# Tokens whose vectors are held in memory together.
TOKENS_AT_ONCE = 1 << 14


def _tokens(column: pa.Array):
    """Hashed words, case kept, and runs of punctuation, in groups of whole texts."""
    return hashed_words(column, WORDS_AND_MARKS, fold=False)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """One unit vector per vocabulary cell, from the words beside it in every text.

    ``texts`` has one column, ``text``.  The table has a fixed size; words that
    share a cell share a vector.
    """
    size = (1 << VOCABULARY_BITS) * DIMENSIONS

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            for _, words, bounds in _tokens(batch.column(0)):
                pair = np.ones(max(len(words) - 1, 0), bool)
                inner = bounds[(bounds > 0) & (bounds < len(words))]
                pair[inner - 1] = False
                left, right = words[:-1][pair], words[1:][pair]
                word, neighbour = np.concatenate([left, right]), np.concatenate([right, left])
                cell = (word >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int64) * DIMENSIONS
                draw = mix(neighbour + np.arange(1, NONZERO + 1, dtype=np.uint64)[:, None])
                at = cell + (draw & np.uint64(DIMENSIONS - 1)).astype(np.int64)
                sign = np.where(draw >> np.uint64(63), 1.0, -1.0)
                total += np.bincount(at.ravel(), sign.ravel(), minlength=size)
        return total

    sums = array_total(texts, count, size).reshape(-1, DIMENSIONS)
    units = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    used = np.abs(sums).sum(1) > 0
    centred = units - (units[used].mean(0) if used.any() else 0)
    centred[~used] = 0
    return (centred / np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each whole text; zeros for a text without words."""
    out = np.zeros((len(column), 2 * DIMENSIONS), np.float32)
    for first, words, bounds in _tokens(column):
        sums = np.zeros((len(bounds) - 1, 2 * DIMENSIONS))
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        cells = (words >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int64)
        for i in range(0, len(words), TOKENS_AT_ONCE):
            own = owner[i : i + TOKENS_AT_ONCE]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            part = vectors[cells[i : i + TOKENS_AT_ONCE]]
            sums[own[starts], :DIMENSIONS] += np.add.reduceat(part, starts)
            sums[own[starts], DIMENSIONS:] += np.add.reduceat(part * part, starts)
        sums /= np.maximum(np.diff(bounds), 1)[:, None]
        sums[:, DIMENSIONS:] = np.sqrt(np.maximum(sums[:, DIMENSIONS:] - sums[:, :DIMENSIONS] ** 2, 0))
        out[first : first + len(sums)] = sums
    return out


@dataclass
class TwoLayerNetwork:
    """Standardised inputs, one hidden layer, and a temperature for the output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> TwoLayerNetwork:
    """Fit by Adam on four fifths of the rows; the rest pick the best epoch and the temperature.

    Without rows, or with one class only, the network answers the smoothed
    share of label 1 for every input.
    """
    rng = np.random.default_rng(seed)
    inputs = x.shape[1]
    centre, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(inputs), np.ones(inputs))
    share = (y.sum() + 1) / (len(y) + 2)
    weights = [rng.normal(0, inputs**-0.5, (inputs, hidden)), np.zeros(hidden), np.zeros(hidden), np.array(np.log(share / (1 - share)))]
    net = TwoLayerNetwork(centre, scale, weights)
    if len(np.unique(y)) < 2:
        return net
    order = rng.permutation(len(x))
    held, own = order[: len(x) // 5], order[len(x) // 5 :]
    z = (x - centre) / scale
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    best, step = (np.inf, weights), 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(own), max(1, len(own) // 128)):
            w1, _, w2, _ = net.weights
            h = np.tanh(z[rows] @ w1 + net.weights[1])
            error = (1 / (1 + np.exp(-(h @ w2 + net.weights[3]))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - h * h)
            gradients = [z[rows].T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum()]
            step += 1
            fresh = []
            for w, g, m in zip(net.weights, gradients, moments, strict=True):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                fresh.append(w - 0.003 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8))
            net.weights = fresh
        loss = _loss(net.logits(x[held]), y[held]) if len(held) else 0.0
        if loss < best[0]:
            best = (loss, net.weights)
    net.weights = best[1]
    if len(held):
        logits = net.logits(x[held])
        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=lambda t: _loss(logits / t, y[held])))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: TwoLayerNetwork

    def score(self, text: Column) -> Column:
        """The probability that a text is good, from its whole text alone."""
        model = self

        @F.arrow_udf("double")
        def score(column: pa.Array) -> pa.Array:
            return pa.array(model.network.probabilities(pooled(column, model.vectors)), pa.float64())

        return score(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn word vectors from all ``docs`` and the network from labelled ones.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``label`` (1 good, 0 bad; other values and nulls are ignored).  At most
    ``max_labelled`` labelled rows, drawn by a hash of their id, reach the
    driver as pooled vectors.  Null texts count as empty.  Other columns are
    ignored, and either table may be empty.
    """
    vectors = word_vectors(docs.select("text"))
    labelled = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
    drawn = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    @F.arrow_udf("array<float>")
    def pool(column: pa.Array) -> pa.Array:
        return pa.array(list(pooled(column, vectors)), pa.list_(pa.float32()))

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = texts.select("doc_id", "label", pool("text").alias("x")).toPandas().sort_values("doc_id")
    x = np.array(rows["x"].tolist(), np.float64).reshape(len(rows), 2 * DIMENSIONS)
    return QualityModel(vectors, fit_network(x, rows["label"].to_numpy(np.float64)))


def keep_good_documents(docs: DataFrame, model: QualityModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least_score``, with all their columns."""
    return docs.where(model.score(docs["text"]) >= least_score)
