"""The compacted prediction table and the drift report."""

from __future__ import annotations

import numpy as np
import pytest

from somnia.operators.drift import feature_drift
from somnia.plans.monitoring import TYPED_PREDICTIONS_SQL, compact_prediction_log, intake_drift_report, typed_predictions


def test_compaction_keeps_every_row_once_however_often_it_runs(spark, small_dir, duck, same_rows, tmp_path):
    out = str(tmp_path / "log")
    compact_prediction_log(spark, small_dir, out)
    judged = compact_prediction_log(spark, small_dir, out)
    same_rows(judged, duck, TYPED_PREDICTIONS_SQL)
    good, damaged = spark.read.parquet(f"{out}/predictions"), spark.read.parquet(f"{out}/quarantine")
    assert good.count() == judged.where("problem is null").count() > 0
    assert damaged.count() == judged.where("problem is not null").count() > 0
    assert good.where("cast(day as string) <> date_format(scored_at, 'yyyy-MM-dd')").count() == 0


def test_each_damaged_row_carries_its_first_problem(spark):
    files = spark.createDataFrame(
        [("new", "Person ID,Predicted Disorder Index"), ("old", "Person ID,Prediction,timestamp"), ("bare", ""), ("none", None)],
        "file_path string, header string",
    )
    stamp = "2026-03-08T02:30:00"
    cells = [
        ("new", "7.9", "2", stamp + ".000001", None),
        ("old", "7", " 0 ", stamp, None),
        ("bare", "x", "1", stamp, "layout"),
        ("none", "7", "1", stamp, "layout"),
        ("missing", "7", "1", stamp, "layout"),
        ("new", "x", "9", "", "person_id"),
        ("new", "7", "3", "", "predicted_disorder_index"),
        ("new", "7", "1", "2026-02-30T00:00:00", "scored_at"),
        ("new", "7", "1", stamp + "\n", "scored_at"),
        ("new", "7", "1", None, "scored_at"),
    ]
    rows = spark.createDataFrame(
        [(f, n, p, None, c, s) for n, (f, p, c, s, _) in enumerate(cells)],
        "file_path string, line_no int, person_id string, sleep_disorder_index string, predicted_disorder_index string, stamp string",
    )
    found = {r["line_no"]: r for r in typed_predictions(files, rows).collect()}
    assert [found[n]["problem"] for n in range(len(cells))] == [c[-1] for c in cells]
    assert (found[0]["person_id"], found[0]["predicted_name"], found[1]["predicted_name"]) == (7, "Insomnia", "No Disorder")


def test_drift_equals_a_brute_force_comparison(spark):
    rng = np.random.default_rng(1)
    train = [(float(x), str(c)) for x, c in zip(rng.integers(0, 40, 300), rng.choice(["a", "b"], 300), strict=True)]
    live = [(float(x), None if c == "n" else str(c)) for x, c in zip(rng.integers(10, 60, 200), rng.choice(["a", "z", "n"], 200), strict=True)]
    found = feature_drift(
        spark.createDataFrame(train, "x double, c string"),
        spark.createDataFrame([("form", *r) for r in live], "source string, x double, c string"),
        ["x"],
        ["c"],
        ["form", "replay"],
    )
    got = {r["feature"]: r for r in found.collect()}
    assert set(got) == {"x", "c"} and {r["source"] for r in got.values()} == {"form"}
    t, v = np.array([r[0] for r in train]), np.array([r[0] for r in live])
    assert got["x"]["distance"] == pytest.approx(max(abs((t <= x).mean() - (v <= x).mean()) for x in range(61)))
    assert got["x"]["unseen_share"] == pytest.approx(((v < t.min()) | (v > t.max())).mean())
    tc, vc = [r[1] for r in train], [r[1] for r in live]
    shares = [abs(tc.count(c) / 300 - vc.count(c) / 200) for c in ("a", "b", "z", None)]
    assert got["c"]["distance"] == pytest.approx(sum(shares) / 2)
    assert got["c"]["unseen_share"] == pytest.approx(sum(c not in ("a", "b") for c in vc) / 200)


def test_drift_without_train_rows_is_unknown(spark):
    live = spark.createDataFrame([("form", 1.0, "a")], "source string, x double, c string")
    rows = feature_drift(live.where("false"), live, ["x"], ["c"], ["form"]).collect()
    assert {(r["feature"], r["live_rows"], r["distance"], r["unseen_share"]) for r in rows} == {("x", 1, None, None), ("c", 1, None, None)}


def test_form_activity_scale_stands_out(spark, small_dir):
    report = {(r["source"], r["feature"]): r for r in intake_drift_report(spark, small_dir).collect()}
    assert len(report) == 20
    activity = "physical_activity_level"
    assert report["form", activity]["distance"] > 0.9 > 0.3 > report["replay", activity]["distance"]
