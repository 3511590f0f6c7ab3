"""Intake JSON decoding and encoding, and form validation, on hand-built rows."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F

from somnia.functions.records import INTAKE_COLUMNS, INTAKE_TYPES, decode_records, encode_record
from somnia.operators import messages as MS
from somnia.operators import submissions as SU


def decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    return [r.asDict() for r in decode_records(df.orderBy("i")).collect()]


def test_decode_edge_cases(spark):
    full = {"Person ID": 5, "Age": 41, "Sleep Duration": 7, "Quality of Sleep": 6, "Physical Activity Level": 2,
            "Stress Level": 5, "BMI Category": "Normal", "Gender": "Male", "Occupation": "Nurse",
            "Heart Rate": 70, "Daily Steps": 5000, "Sleep Disorder Index": 1}
    extra = dict(full, Notes="x" * 2000)
    rows = decode(spark, [
        json.dumps(full),
        json.dumps(extra).replace('"Notes"', '"Other": NaN, "Notes"'),
        json.dumps(dict(full, Age=34.0)),
        json.dumps(dict(full, Age="41")),
        json.dumps(full).replace('"Sleep Duration": 7', '"Sleep Duration": NaN'),
        json.dumps({k.lower(): v for k, v in full.items()}),
        json.dumps(full)[:40],
        "[" + json.dumps(full) + "]",
        "",
        None,
        json.dumps(dict(full, Occupation=5)),
    ])
    assert rows[0]["sleep_duration"] == 7.0 and rows[0]["age"] == 41 and rows[0]["occupation"] == "Nurse"
    assert rows[1]["person_id"] == 5
    assert rows[2]["age"] is None and rows[2]["heart_rate"] == 70
    assert rows[3]["age"] is None
    assert math.isnan(rows[4]["sleep_duration"])
    assert all(v is None for v in rows[5].values())
    for r in rows[6:10]:
        assert all(v is None for v in r.values())
    assert rows[10]["occupation"] == "5"


def as_typed(token, dtype):
    """What a field of a type takes from a value that Python's parser read; numbers come as their written text."""
    number = isinstance(token, tuple)
    if dtype == "string":
        return token[0] if number else token if isinstance(token, str) else None
    if not number or (dtype != "double" and not token[0].lstrip("-").isdigit()):
        return None
    value = float(token[0]) if dtype == "double" else int(token[0])
    return value if dtype == "double" or abs(value) < 2 ** (31 if dtype == "int" else 63) else None


def test_nested_and_repeated_keys_equal_pythons_parser(spark):
    # Damaged records, made up for the test.
    tokens = ["1", "-7", "34.50", "1e2", "99999999999", "NaN", '"5a"', '"7"', '"NaN"', "true", "null", '{"Gender": 3, "Age": 4}', '["Age"]', '"a \\"Age\\": 5, 6"']
    keys = ["Gender", "Age", "Sleep Duration", "x"]
    rng = random.Random(8)
    values = ["{" + ", ".join(f'"{rng.choice(keys)}" : {rng.choice(tokens)}' for _ in range(rng.randrange(6))) + "}" for _ in range(600)]
    values += ['{"x":{"Gender":1},"Gender":"5a"}', '{"x":{"Gender":"y"},"Gender":true}', '{"x":{"Gender":"y"},"Gender":{"a":1}}']
    written = {"parse_int": lambda t: (t,), "parse_float": lambda t: (t,), "parse_constant": lambda t: (t,)}
    types = {name: dtype.simpleString() for name, dtype in INTAKE_TYPES}
    for value, row in zip(values, decode(spark, values), strict=True):
        record = json.loads(value, **written)
        for name, key in (("gender", "Gender"), ("age", "Age"), ("sleep_duration", "Sleep Duration")):
            want = as_typed(record.get(key), types[name])
            assert repr(row[name]) == repr(want), (value, name)


def test_rejects_and_scorable_partition_the_records(spark):
    values = [
        '{"Person ID": 1, "Age": 30, "Sleep Duration": 7.0, "Quality of Sleep": 6, "Physical Activity Level": 40,'
        ' "Stress Level": 4, "Heart Rate": 70, "Daily Steps": 5000}',
        '{"Person ID": 2, "Age": 30.0, "Sleep Duration": NaN, "Quality of Sleep": 6, "Physical Activity Level": 40,'
        ' "Stress Level": 4, "Heart Rate": null, "Daily Steps": 5000}',
        "not json",
    ]
    topic = spark.createDataFrame(
        [(0, i, v.encode()) for i, v in enumerate(values)] + [(0, 0, values[0].encode())],
        "partition int, offset long, value binary",
    )
    decoded = MS.decode_messages(MS.distinct_records(topic))
    ok = MS.scorable(decoded).collect()
    bad = {r.offset: (r.reason, r.missing) for r in MS.rejects(decoded).collect()}
    assert [r.offset for r in ok] == [0]
    assert bad == {1: ("incomplete", ["age", "sleep_duration", "heart_rate"]), 2: ("unparsable", list(bad[2][1]))}
    assert len(bad[2][1]) == 7


def test_encode_then_decode_round_trips(spark):
    df = spark.createDataFrame(
        [(1, 30, float("nan"), "Nurse, \"night\"", 3), (2, None, 6.5, "Ingénieure", None)],
        "person_id long, age int, sleep_duration double, occupation string, sleep_disorder_index int",
    )
    cols = ["person_id", "age", "sleep_duration", "occupation", "sleep_disorder_index"]
    clean = df.withColumn("sleep_duration", F.when(~F.isnan("sleep_duration"), F.col("sleep_duration")))
    enc = clean.select(encode_record(cols).alias("value"))
    for r in enc.collect():
        json.loads(r.value)  # strictly valid JSON
    types = [(c, df.schema[c].dataType) for c in cols]
    back = decode_records(enc, fields=types).orderBy("person_id").collect()
    assert [tuple(r) for r in back] == [(1, 30, None, "Nurse, \"night\"", 3), (2, None, 6.5, "Ingénieure", None)]
    assert set(INTAKE_COLUMNS) >= {"person_id", "sleep_disorder_index"}


FIELDS = ("person_id", "age", "sleep_duration", "quality_of_sleep", "physical_activity_level", "stress_level",
          "bmi_category", "gender", "occupation", "heart_rate", "daily_steps")
GOOD = ("12", "41", "7.1", "6", "4.5", "5", "Normal", "Male", "Nurse", "70", "6000")


def form(spark, rows):
    data = [(i, None, *r) for i, r in enumerate(rows)]
    schema = "submission_id long, submitted_at timestamp, " + ", ".join(f"{f} string" for f in FIELDS)
    return spark.createDataFrame(data, schema)


def with_field(field, value):
    r = list(GOOD)
    r[FIELDS.index(field)] = value
    return tuple(r)


def test_validation_rules(spark):
    cases = [
        (GOOD, []),
        (with_field("age", ""), ["age:missing"]),
        (with_field("age", "  "), ["age:missing"]),
        (with_field("age", "abc"), ["age:not_number"]),
        (with_field("age", "41.5"), ["age:not_integer"]),
        (with_field("age", "1e3"), ["age:not_integer"]),
        (with_field("age", "-1"), ["age:below_min"]),
        (with_field("age", " 41 "), []),
        (with_field("quality_of_sleep", "0"), ["quality_of_sleep:below_min"]),
        (with_field("quality_of_sleep", "11"), ["quality_of_sleep:above_max"]),
        (with_field("quality_of_sleep", "10"), []),
        (with_field("sleep_duration", "7.25"), ["sleep_duration:step"]),
        (with_field("sleep_duration", "7.20"), []),
        (with_field("sleep_duration", "12,000"), ["sleep_duration:not_number"]),
        (with_field("physical_activity_level", "10.1"), ["physical_activity_level:above_max"]),
        (with_field("physical_activity_level", "1e-1"), []),
        (with_field("gender", "male"), ["gender:not_allowed"]),
        (with_field("occupation", "Nurse "), ["occupation:not_allowed"]),
        (with_field("daily_steps", "１２"), ["daily_steps:not_number"]),
        (("", "x", "7.25", "0", "11", "5", "Thin", "Male", "Nurse", "70", None),
         ["person_id:missing", "age:not_number", "sleep_duration:step", "quality_of_sleep:below_min",
          "physical_activity_level:above_max", "bmi_category:not_allowed", "daily_steps:missing"]),
    ]
    out = SU.validate_submissions(form(spark, [c for c, _ in cases])).orderBy("submission_id").collect()
    for (row, want), r in zip(cases, out):
        assert list(r.errors) == want, (row, r.errors)
        assert r.valid == (not want)


def test_failed_cast_rejects_whole_submission(spark):
    rows = [GOOD, with_field("age", "99999999999"), with_field("age", "x")]
    records, rejects = SU.normalize_submissions(SU.validate_submissions(form(spark, rows)))
    got = records.collect()
    assert [r.submission_id for r in got] == [0]
    assert got[0].age == 41 and got[0].sleep_duration == 7.1 and got[0].sleep_disorder_index == 0
    assert sorted(r.submission_id for r in rejects.collect()) == [1, 2]


def test_submit_reports_overflow(spark, monkeypatch):
    from somnia.plans import forms as FP

    rows = [GOOD, with_field("age", "99999999999"), with_field("age", "x")]
    monkeypatch.setattr(FP, "read_table", lambda s, d, n: form(spark, rows))
    out = {r.submission_id: r for r in FP.submit_form_messages(spark, "unused").collect()}
    assert out[0].accepted and json.loads(out[0].message)["Age"] == 41
    assert not out[1].accepted and list(out[1].errors) == ["age:out_of_range"]
    assert not out[2].accepted and list(out[2].errors) == ["age:not_number"]
