"""Declared schemas of the project's tables and a reader for a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("sleep_duration", T.DoubleType()),
        T.StructField("quality_of_sleep", T.IntegerType()),
        T.StructField("physical_activity_level", T.IntegerType()),
        T.StructField("stress_level", T.IntegerType()),
        T.StructField("bmi_category", T.StringType()),
        T.StructField("blood_pressure", T.StringType()),
        T.StructField("heart_rate", T.IntegerType()),
        T.StructField("daily_steps", T.IntegerType()),
        T.StructField("sleep_disorder", T.StringType()),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

FORM_FIELDS = (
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
)

FORM_SCHEMA = T.StructType(
    [T.StructField("submission_id", T.LongType()), T.StructField("submitted_at", T.TimestampType())]
    + [T.StructField(name, T.StringType()) for name in FORM_FIELDS]
)

PREDICTION_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
    ]
)

PREDICTION_CELLS = (
    "person_id",
    "sleep_disorder_index",
    "original_disorder_name",
    "predicted_disorder_index",
    "predicted_disorder_name",
    "stamp",
)

PREDICTION_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in PREDICTION_CELLS]
)

LOG_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)

SCHEMAS = {
    "health_survey": SURVEY_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "form_submissions": FORM_SCHEMA,
    "prediction_files": PREDICTION_FILES_SCHEMA,
    "prediction_rows": PREDICTION_ROWS_SCHEMA,
    "submission_log": LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema.

    The declared schema skips footer-based inference and fixes column order;
    Parquet still prunes columns and pushes filters for every later step.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
