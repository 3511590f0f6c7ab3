"""Toxicity scores: a weighted lexicon found in disguised spellings too, with exception phrases.

Look-alike letters of other alphabets, digits and signs that stand for letters
are folded before anything else.  The lexicon, its weights and the harmless
phrases that excuse its words are learned from labelled texts.  An Aho-Corasick
automaton finds all of them in one pass over a text, and the weight found is
measured against the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.session import stored

# Letters and signs that look like Latin letters, or replace them, and what they are read as.
# A digit one may stand for an i or an l, so that all three are read as i.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "l": "i",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ӏ": "i",
    "α": "a", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
# Characters without width, which can split a word unseen.
INVISIBLE = "­​‌‍⁠﻿"
# Full-width forms stand at a fixed distance from the letters.
_WIDE = {chr(ord(c) + 0xFEE0): LOOKALIKES.get(c, c) for c in "abcdefghijklmnopqrstuvwxyz0123456789"}

MAX_LABELLED = 20_000
# An entry must occur in this many toxic texts, and more often there than chance explains.
LEAST_TEXTS = 3
LEAST_EVIDENCE = 3.0
# Words added to every text's length, so that one word in a short text does not decide.
_SPARE_WORDS = 20
_SMOOTHING = 0.5


def plain_text(text: Column) -> Column:
    """The words of a text after folding, each with a space before and after it."""
    fold = LOOKALIKES | _WIDE
    folded = F.translate(F.lower(F.coalesce(text, F.lit(""))), "".join(fold) + INVISIBLE, "".join(fold.values()))
    return F.regexp_replace(F.concat(F.lit(" "), folded, F.lit(" ")), r"[^\p{L}\p{M}\p{N}]+", " ")


@dataclass
class Lexicon:
    """Weights of words, and phrases in which their words do not count."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase), None))
        for word, weight in self.weights.items():
            found.add_word(f" {word} ", (len(word), weight))
        found.make_automaton()
        return found

    def hits(self, automaton: ahocorasick.Automaton, text: str) -> list[tuple[int, int, float]]:
        """``(start, stop, weight)`` of the lexicon's words in a plain text, excused ones left out."""
        if not self.weights:
            return []
        words, excused = [], []
        for last, (length, weight) in automaton.iter(text):
            (excused if weight is None else words).append((last - length, last, weight))
        if excused:
            words = [w for w in words if not any(start <= w[0] and w[1] <= stop for start, stop, _ in excused)]
        return words

    def density(self, plain: Column) -> Column:
        """The square root of the weight found per word of a plain text."""
        lexicon = self

        @F.arrow_udf(T.DoubleType())
        def density(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = lexicon.automaton()
            for column in columns:
                out = []
                for text in column:
                    value = text.as_py()
                    found = sum(weight for _, _, weight in lexicon.hits(automaton, value))
                    out.append((found / (value.count(" ") - 1 + _SPARE_WORDS)) ** 0.5)
                yield pa.array(out, pa.float64())

        return density(plain)

    def phrases(self, plain: Column) -> Column:
        """Every word of the lexicon in a plain text, together with the word before it and with the one after it."""
        lexicon = self

        @F.arrow_udf(T.ArrayType(T.StringType()))
        def phrases(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = lexicon.automaton()
            for column in columns:
                out = []
                for text in column:
                    value, found = text.as_py(), set()
                    for start, stop, _ in lexicon.hits(automaton, value):
                        before = value.rfind(" ", 0, start - 1) + 1
                        after = value.find(" ", stop + 1)
                        found |= {value[before:stop]} if before < start - 1 else set()
                        found |= {value[start:after]} if after > 0 else set()
                    out.append(sorted(found))
                yield pa.array(out, pa.list_(pa.string()))

        return phrases(plain)


def _learned(texts: DataFrame) -> Lexicon:
    """The lexicon of labelled plain texts: words that toxic ones hold far more often, and their harmless phrases."""
    totals = texts.agg(F.sum("label"), F.count(F.lit(1))).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)

    def counted(terms: Column) -> DataFrame:
        rows = texts.select("label", F.explode(F.array_distinct(terms)).alias("term")).where("term <> ''")
        found = rows.groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        odds = F.log((F.col("toxic") + _SMOOTHING) / (toxic + 2 * _SMOOTHING)) - F.log((F.col("clean") + _SMOOTHING) / (clean + 2 * _SMOOTHING))
        return found.withColumn("weight", odds)

    deviation = F.sqrt(1 / (F.col("toxic") + _SMOOTHING) + 1 / (F.col("clean") + _SMOOTHING))
    telling = (F.col("toxic") >= LEAST_TEXTS) & (F.col("weight") >= LEAST_EVIDENCE * deviation)
    words = counted(F.split("plain", " ")).where(telling).select("term", "weight").collect()
    lexicon = Lexicon({row["term"]: row["weight"] for row in sorted(words)})
    if not words:
        return lexicon
    harmless = counted(lexicon.phrases(F.col("plain"))).where((F.col("clean") >= LEAST_TEXTS) & (F.col("weight") <= 0))
    return Lexicon(lexicon.weights, frozenset(row["term"] for row in harmless.select("term").collect()))


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve over ``x``, lightly held back; flat and low without both labels."""
    share = (y.sum() + 1) / (len(y) + 10)
    line = np.array([np.log(share / (1 - share)), 0.0])
    if len(np.unique(y)) < 2 or x.std() == 0:
        return line[0], 0.0
    inputs = np.stack([np.ones(len(x)), x / x.std()], 1)
    hold = np.array([0.01, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(hold)
        line = line - np.linalg.solve(curve, inputs.T @ (p - y) + hold * line)
    return line[0], line[1] / x.std()


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    intercept: float
    slope: float

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic, from its whole text alone."""
        logit = F.lit(float(self.intercept)) + F.lit(float(self.slope)) * self.lexicon.density(plain_text(text))
        return 1 / (1 + F.exp(-logit))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn lexicon, exceptions and calibration from labelled texts.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``label`` (1 toxic, 0 not; other values and nulls are ignored).  At most
    ``max_labelled`` labelled rows, drawn by a hash of their id, are used, and
    equal texts count once.  A quarter of them calibrates the scores of a
    lexicon learned from the others; the final lexicon is learned from all.
    Null texts count as empty, other columns are ignored, and either table may
    be empty: without toxic examples every text gets the same low score.
    """
    labelled = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
    drawn = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", plain_text(F.col("text")).alias("plain")).join(F.broadcast(drawn), "doc_id")
    texts = stored(texts.groupBy("plain").agg(F.max("label").alias("label")), "labelled-texts")
    tuning = F.pmod(F.xxhash64("plain"), F.lit(4)) == 0
    first = _learned(texts.where(~tuning))
    rows = texts.where(tuning).select("label", first.density(F.col("plain")).alias("x")).toPandas()
    line = _fit_line(rows["x"].to_numpy(np.float64), rows["label"].to_numpy(np.float64))
    return ToxicityModel(_learned(texts), *line)
