"""Quality scores against published values and hand-computed cases."""

from __future__ import annotations

import random

import pytest

from somnia.operators import metrics as ME


def pairs_from_matrix(spark, matrix):
    rows = []
    for actual, counts in enumerate(matrix):
        for predicted, n in enumerate(counts):
            rows += [(actual, predicted)] * n
    return spark.createDataFrame(rows, "label int, prediction int")


# Two-class confusion matrices (rows actual) and the accuracy, weighted
# precision and weighted F1 published for them.
PUBLISHED = [
    ([[14, 2], [0, 9]], 0.92, 0.9345454545454546, 0.9213333333333333),
    ([[13, 3], [2, 7]], 0.8, 0.8066666666666666, 0.8020373514431238),
    ([[12, 4], [2, 7]], 0.76, 0.7776623376623376, 0.764),
    ([[7, 9], [1, 8]], 0.6, 0.7294117647058823, 0.5948717948717949),
    ([[10, 6], [0, 9]], 0.76, 0.856, 0.7623076923076922),
]


@pytest.mark.parametrize("matrix,acc,prec,f1", PUBLISHED)
def test_published_scores(spark, matrix, acc, prec, f1):
    counts = ME.confusion_counts(pairs_from_matrix(spark, matrix))
    r = ME.overall_scores(counts).first()
    assert r["n_pairs"] == 25
    assert abs(r["accuracy"] - acc) < 1e-12
    assert abs(r["weighted_recall"] - acc) < 1e-12
    assert abs(r["weighted_precision"] - prec) < 1e-12
    assert abs(r["weighted_f1"] - f1) < 1e-12


def test_never_and_only_predicted_classes(spark):
    # Class 2 is never predicted; class 3 is only predicted.
    pairs = spark.createDataFrame([(0, 0), (0, 3), (2, 0), (1, 1)], "label int, prediction int")
    counts = ME.confusion_counts(pairs)
    dense = {(r.label, r.prediction): r.n for r in ME.dense_confusion(counts).collect()}
    assert len(dense) == 16 and sum(dense.values()) == 4 and dense[(2, 2)] == 0
    r = ME.overall_scores(counts).first()
    n = 4
    # precision: class0 n=2 tp=1 p=2; class1 n=1 tp=1 p=1; class2 n=1 p=0; class3 n=0
    assert abs(r["weighted_precision"] - (2 * 1 / 2 + 1 * 1 / 1) / n) < 1e-12
    assert abs(r["weighted_recall"] - 2 / n) < 1e-12
    f1 = (2 * 2 * 1 / (2 + 2) + 1 * 2 * 1 / (1 + 1)) / n
    assert abs(r["weighted_f1"] - f1) < 1e-12


def test_no_pairs_gives_nulls(spark):
    pairs = spark.createDataFrame([], "label int, prediction int")
    r = ME.overall_scores(ME.confusion_counts(pairs)).first()
    assert r["n_pairs"] == 0 and r["accuracy"] is None and r["weighted_f1"] is None


def test_metrics_long_keeps_nulls(spark):
    report = spark.createDataFrame([("a", 0.5, None)], "model string, accuracy double, recall double")
    rows = ME.metrics_long(report, ["model"], [("accuracy", "Accuracy"), ("recall", "Recall")]).collect()
    assert sorted((r.metric, r.score) for r in rows) == [("Accuracy", 0.5), ("Recall", None)]


def test_roc_auc_counts_ties_half(spark):
    # Positives scored 0.4 and 0.8 against negatives 0.1, 0.4 and 0.9: 3.5 of 6 pairs.
    rows = [(1, 0.4, 0.6), (1, 0.8, 0.2), (0, 0.1, 0.9), (0, 0.4, 0.6), (0, 0.9, 0.1)]
    scored = spark.createDataFrame(rows, "label int, p1 double, p0 double")
    out = {r["class"]: r for r in ME.roc_auc_one_vs_rest(scored, [0, 1]).collect()}
    assert abs(out[1]["auc"] - 3.5 / 6) < 1e-12
    assert out[1]["positives"] == 2 and out[1]["negatives"] == 3
    # Brute force over all pairs for class 0.
    pos = [p0 for lab, _, p0 in rows if lab == 0]
    neg = [p0 for lab, _, p0 in rows if lab != 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(out[0]["auc"] - want) < 1e-12


def test_roc_auc_over_several_partitions_equals_all_pairs(spark):
    rng = random.Random(6)
    rows = [(rng.choice([0, 1, 1, 2, None]), *[rng.randrange(60) / 59 for _ in range(4)]) for _ in range(500)]
    scored = spark.createDataFrame(rows, "label int, p0 double, p1 double, p2 double, p3 double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        areas = ME.roc_auc_one_vs_rest(scored, [0, 1, 2, 3])
        assert areas._jdf.queryExecution().executedPlan().toString().count("rangepartitioning") == 1
        got = {r["class"]: r.auc for r in areas.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(got) == {0, 1, 2}
    for c, area in got.items():
        own = [r[1 + c] for r in rows if r[0] == c]
        rest = [r[1 + c] for r in rows if r[0] not in (c, None)]
        assert abs(area - sum((a > b) + 0.5 * (a == b) for a in own for b in rest) / (len(own) * len(rest))) < 1e-12
