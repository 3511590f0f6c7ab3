"""Web-form jobs: validate, cast and publish submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.records import encode_record
from somnia.operators import submissions as SU
from somnia.session import fresh_folder, stored
from somnia.sources.messages import as_topic_records, publish_records
from somnia.sources.tables import read_table
from somnia.spec import HEALTH

INTAKE_FIELDS = (
    "person_id",
    "age",
    "sleep_duration",
    "quality_of_sleep",
    "physical_activity_level",
    "stress_level",
    "bmi_category",
    "gender",
    "occupation",
    "heart_rate",
    "daily_steps",
    "sleep_disorder_index",
)


def validated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.validate_submissions(read_table(spark, data_dir, "form_submissions"), HEALTH)


def validate_form_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submission's first violated rule per field, in form order, and whether it is valid."""
    return validated_submissions(spark, data_dir).select("submission_id", "errors", "valid")


def normalized_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    records, _ = SU.normalize_submissions(validated_submissions(spark, data_dir), placeholder=0, spec=HEALTH)
    return records


def normalize_form_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submissions cast to typed intake records with the placeholder label code 0."""
    return normalized_submissions(spark, data_dir)


TOPIC = "subject-intake"


def submit_form_messages(
    spark: SparkSession, data_dir: str, target: str | None = None, kafka_servers: str | None = None
) -> DataFrame:
    """Publish accepted submissions to the intake topic; return all with their message or errors.

    ``target`` is the topic's folder, or its name with ``kafka_servers``; by
    default a new folder under the shared root.
    """
    judged = stored(judged_submissions(spark, data_dir), "submissions")
    times = read_table(spark, data_dir, "form_submissions").select("submission_id", "submitted_at")
    publish_records(form_records(judged, times), target or fresh_folder(spark, TOPIC), kafka_servers)
    return judged


def form_records(judged: DataFrame, times: DataFrame, partition: int = 0) -> DataFrame:
    """The accepted submissions as topic records in one partition, offset = submission id."""
    sent = judged.where("accepted").join(times, "submission_id")
    person = F.get_json_object("message", "$['Person ID']")
    return as_topic_records(
        sent, F.col("message"), person, TOPIC, F.lit(partition), F.col("submission_id"), F.col("submitted_at")
    )


def judged_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission with its intake JSON message when accepted, or its errors when not.

    A submission is accepted when it breaks no rule and every value fits its
    type; accepted rows carry the message to publish, rejected rows keep
    their errors.  A rule-abiding value too large for its type (an age of
    99999999999) is reported as ``<field>:out_of_range``, so every rejected
    row lists at least one error.
    """
    validated = validated_submissions(spark, data_dir)
    typed = validated.select("submission_id", "errors", "valid", *SU.typed_fields(HEALTH))
    numbers = dict(HEALTH.form_numbers)
    fits = None
    for field in numbers:
        cond = F.col(field).isNotNull()
        fits = cond if fits is None else fits & cond
    accepted = F.col("valid") & fits

    def first_error(field: str) -> Column:
        broken = F.get(F.filter("errors", lambda e: e.startswith(f"{field}:")), F.lit(0))
        too_large = F.when(F.col(field).isNull(), F.lit(f"{field}:out_of_range"))
        return F.coalesce(broken, too_large) if field in numbers else broken

    errors = F.array_compact(F.array(*map(first_error, HEALTH.form_fields)))
    typed = typed.withColumn("sleep_disorder_index", F.lit(0).cast("int"))
    return typed.select(
        "submission_id",
        accepted.alias("accepted"),
        F.when(accepted, encode_record(INTAKE_FIELDS, HEALTH)).alias("message"),
        F.when(accepted, F.array().cast("array<string>")).otherwise(errors).alias("errors"),
    )


# Reference SQL (DuckDB) for the form jobs.

def _field_error_sql(field: str) -> str:
    numbers = dict(HEALTH.form_numbers)
    choices = dict(HEALTH.form_choices)
    t = f"trim({field}, ' ')"
    whens = [f"WHEN {field} IS NULL OR {t} = '' THEN '{field}:missing'"]
    if field in numbers:
        rule = numbers[field]
        whens.append(
            f"WHEN NOT regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN '{field}:not_number'"
        )
        if rule.integer:
            whens.append(f"WHEN NOT regexp_full_match({t}, '[+-]?[0-9]+') THEN '{field}:not_integer'")
        if rule.minimum is not None:
            whens.append(f"WHEN TRY_CAST({t} AS DOUBLE) < {float(rule.minimum)} THEN '{field}:below_min'")
        if rule.maximum is not None:
            whens.append(f"WHEN TRY_CAST({t} AS DOUBLE) > {float(rule.maximum)} THEN '{field}:above_max'")
        if rule.step is not None:
            q = f"(TRY_CAST({t} AS DECIMAL(38,18)) * 10)"
            whens.append(f"WHEN {q} <> floor({q}) THEN '{field}:step'")
    else:
        allowed = ", ".join(f"'{c}'" for c in choices[field])
        whens.append(f"WHEN {field} NOT IN ({allowed}) THEN '{field}:not_allowed'")
    return f"CASE {' '.join(whens)} END"


VALIDATE_SUBMISSIONS_SQL = f"""
WITH e AS (
  SELECT submission_id,
         list_filter([{', '.join(_field_error_sql(f) for f in HEALTH.form_fields)}], lambda x: x IS NOT NULL) AS errors
  FROM form_submissions)
SELECT submission_id, errors, len(errors) = 0 AS valid FROM e
"""

NORMALIZE_SUBMISSIONS_SQL = f"""
WITH v AS ({VALIDATE_SUBMISSIONS_SQL}),
c AS (
  SELECT f.submission_id, f.submitted_at,
         TRY_CAST(trim(person_id, ' ') AS BIGINT) AS person_id, TRY_CAST(trim(age, ' ') AS INTEGER) AS age,
         TRY_CAST(trim(sleep_duration, ' ') AS DOUBLE) AS sleep_duration,
         TRY_CAST(trim(quality_of_sleep, ' ') AS INTEGER) AS quality_of_sleep,
         TRY_CAST(trim(physical_activity_level, ' ') AS DOUBLE) AS physical_activity_level,
         TRY_CAST(trim(stress_level, ' ') AS INTEGER) AS stress_level,
         bmi_category, gender, occupation,
         TRY_CAST(trim(heart_rate, ' ') AS INTEGER) AS heart_rate, TRY_CAST(trim(daily_steps, ' ') AS INTEGER) AS daily_steps,
         CAST(0 AS INTEGER) AS sleep_disorder_index, v.valid
  FROM form_submissions f JOIN v USING (submission_id))
SELECT * EXCLUDE (valid) FROM c
WHERE valid AND person_id IS NOT NULL AND age IS NOT NULL AND sleep_duration IS NOT NULL
  AND quality_of_sleep IS NOT NULL AND physical_activity_level IS NOT NULL AND stress_level IS NOT NULL
  AND heart_rate IS NOT NULL AND daily_steps IS NOT NULL
"""
