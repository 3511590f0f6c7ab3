"""The web app's flow end to end: submit, score on the stream, look up, log.

1. Form submissions are validated and cast; accepted ones are published as
   intake records in a topic partition of their own, keyed by submission id.
   The archived topic's records were scored before: their predictions are in
   the archived prediction files.
2. The scoring stream, running since before the submissions, scores every new
   record of the topic folder and appends prediction CSV files to the prediction folder.
3. The prediction folder is read back file by file (header, modification
   time, line numbers) together with the archived prediction files, and each
   person's latest prediction is looked up.
4. Each accepted submission whose person has a prediction gets its log line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.text import format_log_line
from somnia.operators import results as R
from somnia.plans.forms import form_records, judged_submissions, normalized_submissions
from somnia.plans.training import saved_logistic_model
from somnia.session import fresh_folder, stored
from somnia.sources.messages import publish_records
from somnia.sources.predictions import read_prediction_folder
from somnia.sources.tables import PREDICTION_CELLS, read_table
from somnia.streaming import scoring
from somnia.streaming.sources import topic_stream


def form_submission_round_trip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Log lines of accepted submissions after scoring them on the stream and looking them up.

    Output: ``submission_id``, ``person_id``, ``predicted_disorder_name`` and
    the log ``line``.
    """
    work = work_dir or fresh_folder(spark, "round-trip")
    topic_dir, predictions, ckpt = f"{work}/topic", f"{work}/predictions", f"{work}/checkpoint"
    archived = read_table(spark, data_dir, "topic_messages")
    next_partition = archived.agg(F.max("partition")).first()[0]
    next_partition = 0 if next_partition is None else next_partition + 1
    model = saved_logistic_model(spark, data_dir)
    publish_records(archived.limit(0), topic_dir)
    running = scoring.start_scoring(
        topic_stream(spark, topic_dir), model, predictions, ckpt, available_now=False, interval="1 second"
    )
    try:
        submissions = read_table(spark, data_dir, "form_submissions").select("submission_id", "submitted_at")
        publish_records(form_records(judged_submissions(spark, data_dir), submissions, next_partition), topic_dir)
        running.processAllAvailable()
    finally:
        running.stop()

    new_files, new_rows = read_prediction_folder(spark, f"{predictions}/predictions", root=predictions)
    files = read_table(spark, data_dir, "prediction_files").unionByName(new_files)
    rows = read_table(spark, data_dir, "prediction_rows").unionByName(new_rows)
    usable = R.usable_rows(files, rows).withColumn("id", R.coerce_id(F.col("person_id"))).where(F.col("id") != -1)
    latest = R.latest_per_key(
        usable, "id", ["modified_at", "file_path", "line_no"], [c for c in PREDICTION_CELLS if c != "person_id"]
    ).select(F.col("id").alias("person_id"), "predicted_disorder_name")

    subs = normalized_submissions(spark, data_dir).select("submission_id", "submitted_at", "person_id")
    return subs.join(stored(latest, "latest-predictions"), "person_id").select(
        "submission_id",
        "person_id",
        "predicted_disorder_name",
        format_log_line(F.col("submitted_at"), F.col("person_id"), F.col("predicted_disorder_name")).alias("line"),
    )
