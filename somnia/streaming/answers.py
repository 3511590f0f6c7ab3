"""Tell for each form submission which prediction arrived in time, while both stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

WAIT_SECONDS = 10
LATE_SECONDS = 3600
NOBODY = -1


def awaited_predictions(
    submissions: DataFrame, predictions: DataFrame, wait_seconds: int = WAIT_SECONDS, late_seconds: int = LATE_SECONDS
) -> DataFrame:
    """Each submission with the earliest prediction for its person within ``wait_seconds``, or with none.

    ``submissions`` has ``submission_id``, ``person_id`` and ``submitted_at``;
    ``predictions`` has ``person_id``, ``predicted_at`` and ``answer_id``, the
    smallest of which wins among equal times.  Both are streams whose rows come
    at most ``late_seconds`` after later ones.  A submission's row appears once
    both streams have moved past the time in which its answer could still come,
    and both sides are forgotten then.  A row for the person ``NOBODY``, with no
    other id, only moves its stream's time forward.

    People are matched within slots of time, so that the records of a busy
    person are spread over many keys.
    """
    # A row exactly as late as allowed still counts.
    late = f"{late_seconds + 1} seconds"

    def slot(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / wait_seconds)

    # A literal interval, from which Spark derives how long rows must be kept.
    until = F.expr(f"submitted_at + INTERVAL {wait_seconds} SECONDS")
    asked = submissions.select("submission_id", F.col("person_id").alias("person"), "submitted_at").withWatermark("submitted_at", late)
    asked = asked.select("*", F.explode(F.sequence(slot(F.col("submitted_at")), slot(until))).alias("asked_slot"))
    given = predictions.select("person_id", "predicted_at", "answer_id").withWatermark("predicted_at", late)
    given = given.withColumn("given_slot", slot(F.col("predicted_at")))
    in_time = (F.col("predicted_at") >= F.col("submitted_at")) & (F.col("predicted_at") <= until)
    same = (F.col("person") == F.col("person_id")) & (F.col("asked_slot") == F.col("given_slot"))
    answer = F.when(F.col("answer_id").isNotNull(), F.struct("predicted_at", "answer_id"))
    best = asked.join(given, same & in_time, "left_outer").groupBy("submission_id", "person", "submitted_at").agg(F.min(answer).alias("best"))
    return best.select("submission_id", F.col("person").alias("person_id"), "submitted_at", "best.predicted_at", "best.answer_id")


def start_awaiting(
    submissions: DataFrame, predictions: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str = "5 seconds"
) -> StreamingQuery:
    """Append every decided submission to ``sink``; resumes from its checkpoint."""
    writer = awaited_predictions(submissions, predictions).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(sink)


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    """The submissions decided so far."""
    return spark.read.parquet(sink).where("submission_id is not null")
