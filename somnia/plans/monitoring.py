"""Upkeep of a running classifier: one clean prediction table, and drift of live traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.labels import decode_label
from somnia.functions.numbers import strict_code
from somnia.functions.records import decode_records
from somnia.operators.drift import feature_drift
from somnia.operators.joins import bounded_broadcast
from somnia.operators.messages import MESSAGE_KEY, scorable
from somnia.operators.results import coerce_id
from somnia.plans.logs import COERCE_LOGGED_IDS_SQL
from somnia.plans.survey import keyed_trainable
from somnia.session import artifact_folder, path_exists, stored
from somnia.sources.tables import read_table
from somnia.spec import HEALTH

# Headers of the current and of the older prediction files name the prediction so.
PREDICTION_COLUMNS = ("Predicted Disorder Index", "Prediction")
STAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?\z"


def known_code(cell: Column) -> Column:
    """A logged class code as an int; null unless it is one of the label codes."""
    code = strict_code(cell)
    return F.when(code.isin(*[c for c, _ in HEALTH.label_codes]), code)


def typed_predictions(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every logged row with typed cells and its first ``problem``, null for a good row."""
    cells = F.split("header", ",")
    known = files.groupBy("file_path").agg(
        F.max(F.coalesce(F.arrays_overlap(cells, F.array(*map(F.lit, PREDICTION_COLUMNS))), F.lit(False))).alias("readable")
    )
    person = coerce_id(F.col("person_id"))
    predicted = known_code(F.col("predicted_disorder_index"))
    typed = rows.join(bounded_broadcast(stored(known, "file-layouts")), "file_path", "left").select(
        "file_path",
        "line_no",
        F.when(person != -1, person).alias("person_id"),
        known_code(F.col("sleep_disorder_index")).alias("sleep_disorder_index"),
        predicted.alias("predicted_disorder_index"),
        F.when(predicted.isNotNull(), decode_label(predicted, HEALTH.label_names, HEALTH.unknown_name)).alias("predicted_name"),
        F.when(F.col("stamp").rlike(STAMP), F.concat("stamp", F.lit("Z")).try_cast("timestamp")).alias("scored_at"),
        "readable",
    )
    problem = F.when(~F.coalesce("readable", F.lit(False)), F.lit("layout"))
    for name in ("person_id", "predicted_disorder_index", "scored_at"):
        problem = problem.when(F.col(name).isNull(), F.lit(name))
    return typed.withColumn("problem", problem).drop("readable")


def append_new_files(rows: DataFrame, path: str, partition: str) -> None:
    """Append the rows of files that the table at ``path`` does not hold yet.

    Small partitions are merged and large ones split before the write.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        held = spark.read.schema("file_path string").parquet(path).distinct()
        rows = rows.join(bounded_broadcast(held), "file_path", "left_anti")
    rows.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)


def compact_prediction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all prediction files, of both layouts, into one typed table by day.

    Good rows go to ``out_dir/predictions``, divided by the UTC day of
    scoring, damaged ones to ``out_dir/quarantine``, divided by problem; by
    default under one folder per data set.  Files are never changed once
    written, so a run adds only files that a table lacks, and a repeated or
    interrupted run leaves no row twice.  Returns all rows with their problem.
    """
    files = read_table(spark, data_dir, "prediction_files")
    judged = stored(typed_predictions(files, read_table(spark, data_dir, "prediction_rows")), "typed-predictions")
    out = out_dir or artifact_folder(spark, data_dir, "prediction-log")
    day = F.date_format(F.to_utc_timestamp("scored_at", F.current_timezone()), "yyyy-MM-dd")
    append_new_files(judged.where("problem is null").drop("problem").withColumn("day", day), f"{out}/predictions", "day")
    append_new_files(judged.where("problem is not null"), f"{out}/quarantine", "problem")
    return judged


def intake_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features of live form and replay traffic differ from the rows the model was trained on."""
    train = keyed_trainable(spark, data_dir).where("side = 'train'")
    source = F.when(F.col("key").isNull(), F.lit("replay")).otherwise(F.lit("form"))
    topic = read_table(spark, data_dir, "topic_messages")
    decoded = decode_records(topic.withColumn("source", source), [*MESSAGE_KEY, "source"]).distinct()
    return feature_drift(train, scorable(decoded), HEALTH.numeric, HEALTH.categorical, ("form", "replay"))


# Reference SQL (DuckDB).

TYPED_PREDICTIONS_SQL = rf"""
WITH i AS (SELECT DISTINCT file_path, line_no, id FROM ({COERCE_LOGGED_IDS_SQL})),
t AS (SELECT r.file_path, r.line_no, nullif(i.id, -1) AS person_id,
        CASE WHEN trim(sleep_disorder_index, ' ') IN ('0', '1', '2') THEN CAST(trim(sleep_disorder_index, ' ') AS INTEGER) END AS actual,
        CASE WHEN trim(predicted_disorder_index, ' ') IN ('0', '1', '2') THEN CAST(trim(predicted_disorder_index, ' ') AS INTEGER) END AS predicted,
        CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{6}})?') THEN TRY_CAST(stamp AS TIMESTAMP) END AS scored_at,
        EXISTS (SELECT 1 FROM prediction_files f WHERE f.file_path = r.file_path
                AND list_has_any(string_split(header, ','), ['Predicted Disorder Index', 'Prediction'])) AS readable
      FROM prediction_rows r JOIN i USING (file_path, line_no))
SELECT file_path, line_no, person_id, actual, predicted,
       CASE predicted WHEN 0 THEN 'No Disorder' WHEN 1 THEN 'Sleep Apnea' WHEN 2 THEN 'Insomnia' END AS predicted_name, scored_at,
       CASE WHEN NOT readable THEN 'layout' WHEN person_id IS NULL THEN 'person_id'
            WHEN predicted IS NULL THEN 'predicted_disorder_index' WHEN scored_at IS NULL THEN 'scored_at' END AS problem
FROM t
"""
