"""The service followed day by day, from form posts to logged answers."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.records import INTAKE_TYPES, decode_records
from somnia.functions.text import PREDICTION_MARKER
from somnia.operators.messages import MESSAGE_KEY, scorable_condition
from somnia.plans.forms import normalized_submissions
from somnia.plans.logs import prediction_files_scan
from somnia.sources.tables import read_table
from somnia.spec import HEALTH

# Time, level and separators that open a log line.
_LOG_HEAD = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]{3} - ([A-Z]+) - "
_DAY = 86_400_000_000
COUNTS = ("submissions", "accepted", "intake_records", "scorable", "predictions", "answers", "warnings", "errors")


def utc_day(ts: Column) -> Column:
    """A timestamp's date in UTC, whatever the session's zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_DAY))) / _DAY).cast("int"))


def day_counts(rows: DataFrame, day: Column, **conditions: Column) -> DataFrame:
    """Per ``day``, how many rows meet each condition."""
    counted = rows.select(day.alias("day"), *[c.alias(name) for name, c in conditions.items()]).where("day is not null")
    return counted.groupBy("day").agg(*[F.count_if(name).alias(name) for name in conditions])


def intake_days(topic: DataFrame) -> DataFrame:
    """Distinct intake records per day: those that forms sent, and those of any source that can be scored."""
    numbers = [f for f in INTAKE_TYPES if f[0] in HEALTH.numeric]
    decoded = decode_records(topic.withColumn("from_form", F.col("key").isNotNull()), [*MESSAGE_KEY, "timestamp", "from_form"], numbers)
    records = decoded.select(*MESSAGE_KEY, "timestamp", "from_form", scorable_condition().alias("complete")).distinct()
    return day_counts(records, utc_day(F.col("timestamp")), intake_records=F.col("from_form"), scorable=F.col("complete"))


def log_days(log: DataFrame) -> DataFrame:
    """Answers, warnings and errors per day of the log; lines without a valid time and level don't count."""
    head = partial(F.regexp_extract, F.col("line"), _LOG_HEAD)
    time, level = head(1).try_cast("timestamp_ntz"), head(2)
    return day_counts(
        log, time.cast("date"), answers=F.col("line").contains(PREDICTION_MARKER), warnings=level == "WARNING", errors=level == "ERROR"
    )


def daily_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, how many requests reached each step, to see where they get lost.

    Every source is counted by day on its own, so only one row per day and
    task is shuffled; a day without any count has no row.
    """
    forms, every = read_table(spark, data_dir, "form_submissions"), F.lit(True)
    sources = [
        day_counts(forms, utc_day(F.col("submitted_at")), submissions=every),
        day_counts(normalized_submissions(spark, data_dir), utc_day(F.col("submitted_at")), accepted=every),
        intake_days(read_table(spark, data_dir, "topic_messages")),
        day_counts(prediction_files_scan(spark, data_dir), utc_day(F.col("modified_at")), predictions=every),
        log_days(read_table(spark, data_dir, "submission_log")),
    ]
    together = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    days = together.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    return days.where(" + ".join(COUNTS) + " > 0")
