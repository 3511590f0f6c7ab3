"""Prediction-file reading, latest-row lookups and log counts on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from somnia.operators import results as R

HEADER = "Person ID,Sleep Disorder Index,Original Disorder Name,Predicted Disorder Index,Predicted Disorder Name,timestamp"


def test_latest_prediction_rules(spark):
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    files = spark.createDataFrame(
        [("a.csv", t1, HEADER), ("b.csv", t2, HEADER), ("c.csv", t2, HEADER), ("d.csv", t2, "Person ID,Prediction,timestamp"),
         ("e.csv", t2, ""), ("f.csv", t2, HEADER)],
        "file_path string, modified_at timestamp, header string",
    )
    rows = spark.createDataFrame(
        [("a.csv", 1, "7", "old"), ("b.csv", 1, "7.9", "mid"), ("b.csv", 2, "7", "newer line"),
         ("c.csv", 1, "8", "c"), ("b.csv", 3, "8", "b"), ("d.csv", 1, "7", "skipped"), ("a.csv", 2, "x", "bad"),
         ("a.csv", 3, "NaN", "bad"), ("a.csv", 4, None, "bad"), ("d.csv", 2, "9", "only unusable")],
        "file_path string, line_no int, person_id string, predicted_disorder_name string",
    )
    usable = R.usable_rows(files, rows).withColumn("id", R.coerce_id(F.col("person_id")))
    assert usable.where("file_path = 'd.csv'").count() == 0
    latest = {
        r.id: (r.file_path, r.line_no, r.predicted_disorder_name)
        for r in R.latest_per_key(usable.where("id != -1"), "id", ["modified_at", "file_path", "line_no"],
                                  ["predicted_disorder_name"]).collect()
    }
    # Newer file wins; equal times go to the larger path; within a file the later line.
    assert latest == {7: ("b.csv", 2, "newer line"), 8: ("c.csv", 1, "c")}


def test_hot_key_latest_matches_window(spark):
    # One key holds most rows; the aggregate must agree with a ranking window.
    rows = [(7 if i % 3 else i, i % 11, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, line int")
    got = {r.k: (r.t, r.line) for r in R.latest_per_key(df, "k", ["t", "line"], []).collect()}
    want = {}
    for k, t, line in rows:
        if k not in want or (t, line) > want[k]:
            want[k] = (t, line)
    assert got == want


def test_name_counts(spark):
    # Made-up log lines for the test.
    lines = [
        (1, "2024-01-01 09:30:00,125 - INFO - User ID 901 → Predicted: Insomnia"),
        (2, "a Predicted: b Predicted: No Disorder\t"),
        (3, "User ID 902 → Predicted:"),
        (4, "predicted: Insomnia"),
        (5, "2024-01-01 09:30:01,000 - INFO - GET /stats"),
        (6, "x → Predicted: Insomnia "),
        (7, ""),
    ]
    log = spark.createDataFrame(lines, "line_id long, line string")
    got = {r.predicted_name: (r.n, r.first_line_id) for r in R.name_counts(R.predicted_names(log)).collect()}
    assert got == {"Insomnia": (2, 1), "No Disorder": (1, 2), "": (1, 3)}


def test_broadcast_only_below_the_row_bound(spark):
    from somnia.operators.joins import bounded_broadcast

    small = spark.range(2).toDF("k")
    big = spark.range(3).toDF("k")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(bounded_broadcast(small, max_rows=2))
    assert not hinted(bounded_broadcast(big, max_rows=2))
