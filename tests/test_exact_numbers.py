"""Numbers in text, form rules, UTC times and publishing, against values written by hand."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.functions.numbers import strict_code, truncated_long
from somnia.functions.records import decode_records, encode_record
from somnia.functions.text import utc_text
from somnia.operators.submissions import normalize_submissions, validate_submissions
from somnia.plans import forms, intake
from somnia.session import fresh_folder
from somnia.sources.tables import FORM_FIELDS, FORM_SCHEMA

LONGS = {
    "7": 7, "7.9": 7, "-7.9": -7, " 12": 12, "+3": 3, "1e3": 1000, "12.5e-1": 1, "0.00012e5": 12, "-0.5": 0, "000": 0,
    "9007199254740993.5": 9007199254740993, "9223372036854775807.0": 9223372036854775807, "-9223372036854775808": -9223372036854775808,
    "9223372036854775808": -1, "1e19": -1, "1e99999999999999999999": -1, "1e-99999999999999999999": 0, "0e999": 0,
    "7\n": -1, "x": -1, "NaN": -1, "": -1, "Infinity": -1, "1,000": -1, "٣": -1, None: -1,
}


def test_ids_are_truncated_exactly(spark):
    df = spark.createDataFrame([(k,) for k in LONGS], "t string")
    assert {r.t: r.v for r in df.select("t", truncated_long(F.col("t")).alias("v")).collect()} == LONGS


def test_codes_take_nothing_after_their_digits(spark):
    df = spark.createDataFrame([("7",), ("-1",), (" 2 ",), ("7\r",), ("7\n",), ("+7",)], "t string")
    assert [r.v for r in df.select(strict_code(F.col("t")).alias("v")).collect()] == [7, -1, 2, None, None, None]


# A form that breaks no rule, made up for the test.
GOOD = dict(person_id="1", age="41", sleep_duration="7.1", quality_of_sleep="6", physical_activity_level="5", stress_level="3",
            bmi_category="Normal", gender="Male", occupation="Nurse", heart_rate="70", daily_steps="8000")


def form_rows(spark, changes):
    rows = [(i, dt.datetime(2026, 3, 3), *[{**GOOD, **c}[f] for f in FORM_FIELDS]) for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, FORM_SCHEMA)


def test_form_rules_are_decided_on_the_decimal_text(spark):
    cases = [
        ({}, []), ({"age": "41\n"}, ["age:not_number"]), ({"sleep_duration": "0.30000000000000004"}, ["sleep_duration:step"]),
        ({"physical_activity_level": "10.00000000000000001"}, ["physical_activity_level:above_max"]),
        ({"physical_activity_level": "10.000"}, []), ({"sleep_duration": "71e-1"}, []), ({"sleep_duration": "715e-2"}, ["sleep_duration:step"]),
        ({"sleep_duration": "-0.0"}, []), ({"sleep_duration": "-0.01"}, ["sleep_duration:below_min"]), ({"stress_level": "0"}, ["stress_level:below_min"]),
        ({"sleep_duration": "1e400"}, []),
    ]
    checked = validate_submissions(form_rows(spark, [c for c, _ in cases]))
    assert [r.errors for r in checked.orderBy("submission_id").collect()] == [e for _, e in cases]
    records, rejects = normalize_submissions(checked)
    assert {r.submission_id for r in rejects.collect()} == {i for i, (_, e) in enumerate(cases) if e} | {10}
    assert records.count() == 5 - 1


def test_utc_text_on_days_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["2026-03-08T02:30:00Z", "2026-03-08T07:30:00Z", "2026-11-01T05:30:00Z", "2026-11-01T06:30:00.123Z"]
        df = spark.createDataFrame([(t,) for t in times], "t string")
        got = [r.v for r in df.select(utc_text(F.col("t").cast("timestamp")).alias("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2026-03-08 02:30:00,000", "2026-03-08 07:30:00,000", "2026-11-01 05:30:00,000", "2026-11-01 06:30:00,123"]


def test_accepted_forms_and_survey_rows_are_published(spark, small_dir):
    topic = fresh_folder(spark, "topic")
    judged = forms.submit_form_messages(spark, small_dir, topic).collect()
    sent = {r.offset: json.loads(r.value) for r in spark.read.parquet(topic).collect()}
    assert sent == {r.submission_id: json.loads(r.message) for r in judged if r.accepted}
    assert all(r.accepted == (not r.errors) for r in judged) and len(sent) < len(judged)
    lines = fresh_folder(spark, "replay")
    rows = intake.replay_survey_messages(spark, small_dir, lines).collect()
    assert sorted(r.value for r in spark.read.text(lines).collect()) == sorted(r.value for r in rows)


def test_intake_fields_follow_their_json_types(spark):
    fields = [("age", T.IntegerType()), ("sleep_duration", T.DoubleType()), ("gender", T.StringType())]
    # Damaged records, made up for the test.
    cases = {
        '{"Age":41,"Sleep Duration":7.5,"Gender":"Male"}': (41, 7.5, "Male"),
        '{"Age":"41","Sleep Duration":"NaN","Gender":true}': (None, None, None),
        '{"Age":41.0,"Sleep Duration":7,"Gender":{"a":1}}': (None, 7.0, None),
        '{"Age":1,"Sleep Duration":"7","Gender":[1]}': (1, None, None),
        '{"Gender" : 34.50}': (None, None, "34.50"),
        '{"Gender":NaN}': (None, None, "NaN"),
        '{"Gender":"true"}': (None, None, "true"),
        '{"Gender":"[x]"}': (None, None, "[x]"),
        '{"Age":1} x': (None, None, None),
        '{"Age":1},{"Age":2}': (None, None, None),
        "{'Age':1}": (None, None, None),
        '[{"Age":1}]': (None, None, None),
        '{"Age":1': (None, None, None),
        "": (None, None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: (r.age, r.sleep_duration, r.gender) for r in decode_records(df, ["value"], fields).collect()}
    assert got == cases
    odd = spark.createDataFrame([(float("inf"),), (float("nan"),), (1.5,)], "sleep_duration double")
    assert [json.loads(r.v)["Sleep Duration"] for r in odd.select(encode_record(["sleep_duration"]).alias("v")).collect()] == [None, None, 1.5]
