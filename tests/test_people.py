"""Profiles, erasure, the daily report and spelling clean-up, against plain Python over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import types as T

from somnia.operators.spellings import replace_spellings, spelling_changes
from somnia.plans.ablation import BASE, compare_feature_sets, feature_sets, pressure_rows
from somnia.plans.intake import decode_topic_messages, scorable_messages
from somnia.plans.logs import coerce_logged_ids, prediction_files_scan
from somnia.plans.forms import normalize_form_submissions
from somnia.plans.people import OWNERS, PROFILE_FIELDS, current_person_profiles, erase_person, latest_known
from somnia.plans.service import COUNTS, daily_service_report, log_days
from somnia.operators.splits import keyed_split
from somnia.plans.survey import SEED, TRAIN_SHARE, survey
from somnia.sources.tables import read_table, table_path


def known(value) -> bool:
    return value is not None and value != "NaN" and not (isinstance(value, float) and math.isnan(value))


def test_profiles_keep_each_fields_latest_known_value(spark, small_dir):
    sent = {(r["partition"], r["offset"]): r["timestamp"] for r in read_table(spark, small_dir, "topic_messages").drop("key", "value").collect()}
    records = defaultdict(list)
    for r in decode_topic_messages(spark, small_dir).where("person_id is not null").collect():
        place = (r["partition"], r["offset"])
        records[r["person_id"]].append(((sent[place], *place), r))
    want = {}
    for person, rows in records.items():
        rows.sort(key=lambda x: x[0])
        fields = {name: next((r[name] for _, r in reversed(rows) if known(r[name])), None) for name, _ in PROFILE_FIELDS}
        want[person] = {"person_id": person, **fields, "updated_at": rows[-1][0][0], "records": len(rows)}
    assert {r["person_id"]: r.asDict() for r in current_person_profiles(spark, small_dir).collect()} == want


FIELDS = (("age", T.IntegerType()), ("sleep", T.DoubleType()), ("job", T.StringType()))
RECORD = "person long, at long, offset long, age int, sleep double, job string"


def test_gaps_never_hide_older_values(spark):
    # Records made up for this test.
    rows = [
        (1, 1, 0, 30, 7.0, "Nurse"), (1, 2, 0, None, 6.0, "NaN"), (1, 3, 0, 31, 8.0, "Cook"), (1, 4, 0, 32, math.nan, None),
        (2, 5, 1, None, 5.0, "Clerk"), (2, 5, 2, 40, None, None), (2, 4, 9, 39, 4.0, ""),
        (3, 1, 0, None, math.nan, "NaN"), (3, None, None, 50, None, None),
        (None, 1, 0, 20, 7.5, "Nurse"), (None, 2, 0, None, None, "nan"),
    ]
    found = latest_known(spark.createDataFrame(rows, RECORD), "person", ("at", "offset"), FIELDS)
    assert {tuple(r) for r in found.collect()} == {
        (1, 32, 8.0, "Cook", 4, 4), (2, 40, 5.0, "Clerk", 5, 3), (3, 50, None, None, 1, 2), (None, 20, 7.5, "nan", 2, 2),
    }
    assert latest_known(spark.createDataFrame([], RECORD), "person", ("at", "offset"), FIELDS).collect() == []


def test_complete_records_are_shuffled_with_one_order(spark):
    wide = tuple((f"f{n}", T.IntegerType()) for n in range(20))
    rows = spark.range(1000).selectExpr("-id as person", "id as at", "id as offset", *[f"cast(id as int) as {name}" for name, _ in wide])
    found = latest_known(rows, "person", ("at", "offset"), wide)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().executedPlan()
    while "Exchange" not in plan.nodeName():
        plan = plan.plan() if "QueryStage" in plan.nodeName() else plan.children().head()
    # 20 fields and one order take 8 bytes a value; an order for every field would take 60 values and more.
    assert plan.metrics().apply("dataSize").value() < 1000 * 8 * 60


def test_erasure_removes_the_persons_rows_and_nothing_else(spark, small_dir, tmp_path):
    counts = {r["table_name"]: r for r in erase_person(spark, small_dir, 7, str(tmp_path)).collect()}
    assert set(counts) == set(OWNERS)
    for name, r in counts.items():
        before, after = (spark.read.parquet(table_path(d, name)) for d in (small_dir, str(tmp_path)))
        assert before.schema == after.schema
        assert r["kept"] == after.count() and r["removed"] + r["kept"] == before.count() and r["removed"] > 0
        assert after.exceptAll(before).count() == 0
    assert decode_topic_messages(spark, str(tmp_path)).where("person_id = 7").count() == 0
    assert coerce_logged_ids(spark, str(tmp_path)).where("id = 7").count() == 0
    again = erase_person(spark, str(tmp_path), 7, str(tmp_path / "again")).collect()
    assert [r["removed"] for r in again] == [0] * 5


def test_a_persons_rows_are_known_in_damaged_records_too(spark):
    # Records, cells and lines made up for this test.
    cases = {
        "topic_messages": [
            ("7", None, True), (None, '{"Person ID": 7, "Age":', True), (None, '{"PERSON ID" : "7.0"', True), (None, '"person id":70e-1', True),
            (None, '{"Person\\u0020ID":7}', True), (None, '{"x":{"Person ID":7}}', True),
            ("77", '{"Person ID": 77}', False), (None, '{"Person ID": 7.5}', False), (None, '{"Person ID": -7}', False),
            (None, '{"Age": 7}', False), (None, '{"Person ID": 7.00000000000000000001}', False), (None, None, False),
        ],
        "form_submissions": [(" 07 ", True), ("+7", True), ("7.0", False), ("-7", False), ("٧", False), ("", False), (None, False)],
        "submission_log": [("User ID 7", True), ("x User ID 7, retrying", True), ("User ID 71", False), ("user id 7", False), (None, False)],
    }
    schemas = {"topic_messages": "key string, value string, theirs boolean", "form_submissions": "person_id string, theirs boolean",
               "submission_log": "line string, theirs boolean"}
    for name, rows in cases.items():
        made = spark.createDataFrame(rows, schemas[name]).withColumnRenamed("theirs", "expected")
        judged = OWNERS[name](made, 7).collect()
        assert len(judged) == len(rows)
        assert [r for r in judged if bool(r["theirs"]) != r["expected"]] == []


def test_daily_counts_sum_to_their_sources(spark, small_dir):
    days = {r["day"]: r for r in daily_service_report(spark, small_dir).collect()}
    totals = {c: sum(r[c] for r in days.values()) for c in COUNTS}
    topic = read_table(spark, small_dir, "topic_messages")
    assert totals["submissions"] == read_table(spark, small_dir, "form_submissions").count()
    assert totals["accepted"] == normalize_form_submissions(spark, small_dir).count()
    assert totals["intake_records"] == topic.where("key is not null").select("partition", "offset").distinct().count()
    assert totals["scorable"] == scorable_messages(spark, small_dir).count()
    assert all(sum(r[c] for c in COUNTS) > 0 for r in days.values())
    # The test session runs in UTC.
    for column, rows, time in (
        ("submissions", read_table(spark, small_dir, "form_submissions"), "submitted_at"),
        ("predictions", prediction_files_scan(spark, small_dir), "modified_at"),
    ):
        per_day = {r["d"]: r["count"] for r in rows.selectExpr(f"cast({time} as date) as d").groupBy("d").count().collect()}
        assert {d: r[column] for d, r in days.items() if r[column]} == per_day


def test_log_lines_count_by_their_own_valid_time(spark):
    # Log lines made up for this test.
    lines = [
        "2026-03-08 23:59:59,999 - INFO - User ID 1 → Predicted: Insomnia",
        "2026-03-08 00:00:00,000 - WARNING - Predicted: late",
        "2026-03-09 10:00:00,000 - ERROR - predicted: x",
        "2026-02-30 10:00:00,000 - ERROR - no such day",
        "2026-03-09 25:00:00,000 - ERROR - no such hour",
        " 2026-03-09 10:00:00,000 - ERROR - x",
        "2026-03-09 10:00:00 - ERROR - x",
        "Predicted: Insomnia",
        "",
        None,
    ]
    found = log_days(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {str(r["day"]): (r["answers"], r["warnings"], r["errors"]) for r in found} == {"2026-03-08": (2, 1, 0), "2026-03-09": (0, 0, 1)}


def test_spellings_follow_the_most_frequent_one(spark):
    job = ["Nurse"] * 3 + ["nurse "] * 2 + ["F", "Female", "École  Normale", "école normale", "ecole normale", " 　", "", None]
    rows = spark.createDataFrame([(n, j, "x") for n, j in enumerate(job)], "id int, job string, other string")
    changes = spelling_changes(rows, ["job", "other"])
    out = replace_spellings(rows, changes, ["job", "other"])
    assert out.columns == ["id", "job", "other", "changed"]

    counts = Counter(j for j in job if j is not None)
    key = lambda j: re.sub(r"\s+", " ", j).strip().lower()

    def usual(j):
        return min((s for s in counts if key(s) == key(j)), key=lambda s: (-counts[s], s)) if j is not None and key(j) else None

    want = [(n, usual(j), "x", ["job"] if usual(j) != j else []) for n, j in enumerate(job)]
    assert sorted(tuple(r) for r in out.collect()) == want
    assert {r["value"]: (r["replacement"], r["n"]) for r in changes.collect()} == {j: (usual(j), counts[j]) for j in counts if usual(j) != j}
    assert spelling_changes(out, ["job", "other"]).count() == 0


def test_every_feature_set_is_judged_on_the_same_persons(spark, small_dir):
    people = survey(spark, small_dir)
    rows = keyed_split(pressure_rows(people), "person_id", SEED, TRAIN_SHARE)
    pressure = {r["person_id"]: r["blood_pressure"] for r in people.collect()}
    assert all(f"{r['systolic']:.0f}/{r['diastolic']:.0f}" == pressure[r["person_id"]] for r in rows.collect())
    sets = feature_sets()
    assert len(sets) == 12 and "gender" not in sets["without gender"].categorical
    few = {c: sets[c] for c in (BASE, "without age", "with blood_pressure")}
    report = {r["change"]: r for r in compare_feature_sets(rows, few).collect()}
    tested = rows.where("side = 'test'").count()
    for r in report.values():
        assert abs(r["accuracy"] * tested - round(r["accuracy"] * tested)) < 1e-6 and 0 < r["f1_score"] <= 1
        assert r["gain"] == r["accuracy"] - report[BASE]["accuracy"]
