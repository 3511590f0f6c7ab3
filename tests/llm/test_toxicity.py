"""Toxicity scores on made-up texts with known insults, disguises and harmless phrases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from somnia.llm.toxicity import fit_toxicity_model, plain_text

PLAIN = "the report shows how trains and boats moved over a long quiet summer near town".split()


def made_up(rng: random.Random, toxic: bool) -> str:
    """Made up for the test: 'blockhead' and 'nitwit' are insults, but a 'nitwit comb' is a tool."""
    words = rng.choices(PLAIN, k=40)
    if toxic:
        words[rng.randrange(20)] = "blockhead"
        words[rng.randrange(20, 40)] = "nitwit"
    elif rng.random() < 0.15:
        words[10:12] = ["nitwit", "comb"]
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(2)
    return [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]


@pytest.fixture(scope="module")
def model(spark, documents, labelled):
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled[:400]] + [(None, 1), (5_000, None)], "doc_id long, label int")
    return fit_toxicity_model(documents([(i, t) for i, t, _ in labelled]), labels)


def scores(model, documents, texts):
    rows = documents(list(enumerate(texts))).select("doc_id", model.score(F.col("text")).alias("p")).collect()
    return [r.p for r in sorted(rows)]


def test_texts_without_labels_are_told_apart(model, documents, labelled):
    found = scores(model, documents, [t for _, t, _ in labelled[400:]])
    assert [int(p >= 0.5) for p in found] == [y for _, _, y in labelled[400:]]


def test_disguises_and_exceptions(model, documents):
    insults = ["you bl0ckhead and n1twit", "you bӏосkhеаd, NITWIT", "you block​head nitw­it", "ｂｌｏｃｋｈｅａｄ nitwit"]
    harmless = ["a nitwit comb for the summer", None, "", "   ", "blockheadnitwit", "trains " * 50_000]
    found = scores(model, documents, insults + harmless)
    assert all(p >= 0.5 for p in found[:4])
    assert all(0 <= p < 0.5 for p in found[4:])


def test_no_labels_give_one_low_score(spark, documents):
    model = fit_toxicity_model(documents([(1, "a")]), spark.createDataFrame([], "doc_id long, label int"))
    assert len(set(scores(model, documents, ["a", None, "b c"]))) == 1
    assert scores(model, documents, ["a"])[0] < 0.5
    assert scores(fit_toxicity_model(documents([]), spark.createDataFrame([(1, 1)], "doc_id long, label int")), documents, ["x"])[0] < 0.5


def test_plain_text(documents):
    row = documents([(1, "He11o, W0RLD!\nnew")]).select(plain_text(F.col("text"))).first()
    assert row[0] == " heiio worid new "
