"""Intake-topic jobs: decoding archived records, scorability, rejects, replayed survey records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.functions.records import decode_records, encode_record
from somnia.operators import features as FE
from somnia.operators import messages as MS
from somnia.plans.survey import encoded_survey
from somnia.plans.training import fitted_index, split_rows
from somnia.session import fresh_folder, stored
from somnia.sources.messages import publish_json_lines
from somnia.sources.tables import read_table
from somnia.spec import HEALTH

SURVEY_WIRE_ORDER = (
    "person_id",
    "gender",
    "age",
    "occupation",
    "sleep_duration",
    "quality_of_sleep",
    "physical_activity_level",
    "stress_level",
    "bmi_category",
    "blood_pressure",
    "heart_rate",
    "daily_steps",
    "sleep_disorder",
    "sleep_disorder_index",
)


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = read_table(spark, data_dir, "topic_messages").select("partition", "offset", "value")
    return MS.decode_distinct(topic)


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct archived record decoded into the twelve typed intake fields."""
    return decoded_messages(spark, data_dir)


def scorable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records whose seven numeric features are present and not NaN."""
    return MS.scorable(decoded_messages(spark, data_dir))


def message_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record scoring would drop, with the reason and the missing features."""
    return MS.rejects(decoded_messages(spark, data_dir))


def message_category_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorable records' categories indexed with the indices fitted on the survey's train rows."""
    indexer = FE.category_indexer(fitted_index(split_rows(spark, data_dir)))
    out = indexer.transform(scorable_messages(spark, data_dir))
    return out.select(
        "partition", "offset", "gender_index", "occupation_index", F.col("bmi_category_index").alias("bmi_index")
    )


def replayed_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded survey rows with ``value``: one JSON record per row under the spaced names."""
    return encoded_survey(spark, data_dir).select("person_id", encode_record(SURVEY_WIRE_ORDER, HEALTH).alias("value"))


def replay_survey_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish every encoded survey row as one JSON line, and return the published rows.

    ``target`` is the JSON-lines folder to append to; by default a new one
    under the shared root.
    """
    rows = stored(replayed_survey(spark, data_dir), "survey-messages")
    publish_json_lines(rows, "value", target or fresh_folder(spark, "survey-replay"))
    return rows


SURVEY_RECORD_TYPES = (
    ("person_id", T.LongType()),
    ("gender", T.StringType()),
    ("age", T.IntegerType()),
    ("occupation", T.StringType()),
    ("sleep_duration", T.DoubleType()),
    ("quality_of_sleep", T.IntegerType()),
    ("physical_activity_level", T.DoubleType()),
    ("stress_level", T.IntegerType()),
    ("bmi_category", T.StringType()),
    ("blood_pressure", T.StringType()),
    ("heart_rate", T.IntegerType()),
    ("daily_steps", T.IntegerType()),
    ("sleep_disorder", T.StringType()),
    ("sleep_disorder_index", T.IntegerType()),
)


def survey_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows encoded as intake JSON and decoded again with the intake rules."""
    msgs = replayed_survey(spark, data_dir)
    return decode_records(msgs, fields=SURVEY_RECORD_TYPES)



def score_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scorable archived record scored in one batch by the saved logistic pipeline.

    The same report rows the scoring stream appends, stamped with the job's
    start time; the stream's output over the same records must equal it.
    """
    from somnia.functions.text import utc_iso_text
    from somnia.plans.training import saved_logistic_model
    from somnia.streaming.scoring import score_decoded

    model = saved_logistic_model(spark, data_dir)
    stamp = utc_iso_text(F.current_timestamp())
    return score_decoded(decoded_messages(spark, data_dir), model, stamp)


def message_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected intake records per reason and missing feature.

    An unparsable record counts once under feature ``(all)``; an incomplete
    one counts once under each feature it lacks.  One grouped count over the
    rejects.
    """
    rej = MS.rejects(decoded_messages(spark, data_dir))
    features = F.when(F.col("reason") == "unparsable", F.array(F.lit("(all)"))).otherwise(F.col("missing"))
    return (
        rej.select("reason", F.explode(features).alias("feature"))
        .groupBy("reason", "feature")
        .agg(F.count(F.lit(1)).alias("n"))
    )
