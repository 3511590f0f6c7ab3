"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from somnia.functions.labels import PANDAS_MISSING_TOKENS, decode_label, encode_label, null_tokens
from somnia.functions.numbers import strict_code, truncated_long
from somnia.functions.text import format_log_line, parse_log_name
from somnia.spec import HEALTH


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def test_null_tokens_are_exact(spark):
    values = ["None", "none", " None", "N/A", "NaN", "", None, "Insomnia", "null", "NULL "]
    got = [r[0] for r in one_col(spark, values).orderBy("i").select(null_tokens(F.col("v"))).collect()]
    assert got == [None, "none", " None", None, None, None, None, "Insomnia", None, "NULL "]
    assert len(PANDAS_MISSING_TOKENS) == 19


def test_encode_and_decode_labels(spark):
    values = ["None", "Sleep Apnea", "Insomnia", "insomnia", " Sleep Apnea", None, "Narcolepsy"]
    df = one_col(spark, values).orderBy("i")
    codes = [r[0] for r in df.select(encode_label(F.col("v"), HEALTH.label_codes)).collect()]
    assert codes == [0, 1, 2, -1, -1, -1, -1]
    names = spark.createDataFrame([(0,), (1,), (2,), (3,), (None,)], "c int")
    got = [r[0] for r in names.select(decode_label(F.col("c"), HEALTH.label_names)).collect()]
    assert got == ["No Disorder", "Sleep Apnea", "Insomnia", "Unknown", "Unknown"]
    # Decoding inverts the training code for every known class.
    for code, text in HEALTH.label_codes:
        assert dict(HEALTH.label_names)[code] in ("No Disorder", text)


def test_truncated_long_ids(spark):
    values = ["7", "7.9", "x", "NaN", None, " 12", "12.0", "-3.7", "1e3", "", "Infinity",
              "99999999999999999999", "9223372036854775807", "+5", "１２"]
    got = [r[0] for r in one_col(spark, values).orderBy("i").select(truncated_long(F.col("v"))).collect()]
    assert got == [7, 7, -1, -1, -1, 12, 12, -3, 1000, -1, -1, -1, 9223372036854775807, 5, -1]


def test_strict_code(spark):
    values = ["0", " 2 ", "1.0", "", None, "-1", "+1", "7"]
    got = [r[0] for r in one_col(spark, values).orderBy("i").select(strict_code(F.col("v"))).collect()]
    assert got == [0, 2, None, None, None, -1, None, 7]


def test_parse_log_name(spark):
    # Made-up log lines for the test.
    lines = [
        "2024-01-01 09:30:00,125 - INFO - User ID 901 → Predicted: Insomnia",
        "a Predicted: b Predicted: No Disorder\t",
        "User ID 902 → Predicted:",
        "x Predicted:  Sleep Apnea \r",
        "x Predicted:　No  Disorder ",
    ]
    got = [r[0] for r in one_col(spark, lines).orderBy("i").select(parse_log_name(F.col("v"))).collect()]
    assert got == ["Insomnia", "No Disorder", "", "Sleep Apnea", "No  Disorder"]


def test_format_log_line_round_trips(spark):
    ts = dt.datetime(2026, 3, 5, 9, 30, 0, 125000)
    df = spark.createDataFrame([(ts, 901, "Insomnia"), (ts, 7, None)], "ts timestamp, p long, n string")
    lines = [r[0] for r in df.select(format_log_line(F.col("ts"), F.col("p"), F.col("n"))).collect()]
    assert lines[0] == "2026-03-05 09:30:00,125 - INFO - User ID 901 → Predicted: Insomnia"
    assert lines[1].endswith("User ID 7 → Predicted: N/A")
    back = spark.createDataFrame([(x,) for x in lines], "v string").select(parse_log_name(F.col("v")))
    assert [r[0] for r in back.collect()] == ["Insomnia", "N/A"]
