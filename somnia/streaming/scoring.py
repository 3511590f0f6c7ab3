"""Score the intake stream with a saved pipeline and append report rows as CSV.

Each micro-batch: distinct records are decoded; scorable ones (all numeric
features present, not NaN) are scored by the saved pipeline and reported
with id, actual code and name, predicted code and name and the micro-batch
time; the others are written as rejects with their reasons.  Both outputs of
batch ``b`` go to ``batch=<b>`` folders written with overwrite, so a batch
replayed after a failure replaces its own output: the sink holds each
record exactly once.

The model may come from a store of versions: every batch then takes the newest
one, so a retrained model enters service between two batches.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.labels import decode_label
from somnia.functions.text import utc_iso_text
from somnia.operators import messages as MS
from somnia.sources.csv import csv_scan, csv_sink
from somnia.sources.models import ModelStore
from somnia.spec import HEALTH
from somnia.streaming.offsets import decoded_stream

ROWS_PER_FILE = 1_000_000

# Header names of the prediction files, in column order.
REPORT_HEADER = (
    ("partition", "partition"),
    ("offset", "offset"),
    ("person_id", "Person ID"),
    ("sleep_disorder_index", "Sleep Disorder Index"),
    ("original_disorder_name", "Original Disorder Name"),
    ("predicted_disorder_index", "Predicted Disorder Index"),
    ("predicted_disorder_name", "Predicted Disorder Name"),
    ("stamp", "timestamp"),
)

REPORT_SCHEMA = (
    "partition int, offset long, `Person ID` long, `Sleep Disorder Index` int, `Original Disorder Name` string, "
    "`Predicted Disorder Index` int, `Predicted Disorder Name` string, timestamp string"
)


VERSION_HEADER = "Model Version"


def report_rows(scored: DataFrame, stamp) -> DataFrame:
    """Report columns of scored records; names use training's coding."""
    code = F.col("prediction").cast("int")
    return scored.select(
        "partition",
        "offset",
        "person_id",
        "sleep_disorder_index",
        decode_label(F.col("sleep_disorder_index"), HEALTH.label_names, HEALTH.unknown_name).alias("original_disorder_name"),
        code.alias("predicted_disorder_index"),
        decode_label(code, HEALTH.label_names, HEALTH.unknown_name).alias("predicted_disorder_name"),
        stamp.alias("stamp"),
    )


def score_decoded(decoded: DataFrame, model: PipelineModel, stamp) -> DataFrame:
    """Score the scorable records of a decoded batch (or stream)."""
    return report_rows(model.transform(MS.scorable(decoded)), stamp)


def start_scoring(
    topic: DataFrame,
    model: PipelineModel | ModelStore,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "5 seconds",
    at: str | None = None,
    deduplicate: bool = True,
):
    """Start the scoring stream; predictions go to ``sink/predictions``, rejects to ``sink/rejects``.

    Each report row is stamped with its micro-batch's start time, or with
    the fixed ISO-8601 text ``at`` when given.  ``deduplicate=False`` for a
    source that never repeats a record (Kafka): the stream then keeps no
    state.  With a ``ModelStore``, the newest version scores each batch and
    every row names it.
    """
    batch_time = F.lit(at).cast("timestamp") if at else F.current_timestamp()
    decoded = decoded_stream(topic, deduplicate).withColumn("batch_time", batch_time)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # One output file per ROWS_PER_FILE records.  The shuffle comes after the
            # model, which runs on all partitions of the batch.
            files = max(1, math.ceil(batch.count() / ROWS_PER_FILE))
            stamp = utc_iso_text(F.col("batch_time"))
            version, fitted = model.current() if isinstance(model, ModelStore) else (None, model)
            report = score_decoded(batch, fitted, stamp).select(*[F.col(c).alias(h) for c, h in REPORT_HEADER])
            if version is not None:
                report = report.withColumn(VERSION_HEADER, F.lit(version))
            csv_sink(report.repartition(files), f"{sink}/predictions/batch={batch_id}")
            rejects = MS.rejects(batch).withColumn("missing", F.concat_ws(";", "missing"))
            csv_sink(rejects.repartition(files), f"{sink}/rejects/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_predictions(spark: SparkSession, sink: str) -> DataFrame:
    """The prediction rows written so far, in report column names."""
    rows = csv_scan(spark, f"{sink}/predictions", REPORT_SCHEMA + ", batch long")
    return rows.select(*[F.col(h).alias(c) for c, h in REPORT_HEADER])


def read_versioned_predictions(spark: SparkSession, sink: str) -> DataFrame:
    """The prediction rows of a stream with a ``ModelStore``, each with its ``batch`` and ``model_version``."""
    rows = csv_scan(spark, f"{sink}/predictions", f"{REPORT_SCHEMA}, `{VERSION_HEADER}` int, batch long")
    return rows.select(*[F.col(h).alias(c) for c, h in REPORT_HEADER], "batch", F.col(VERSION_HEADER).alias("model_version"))


def read_rejects(spark: SparkSession, sink: str) -> DataFrame:
    rows = csv_scan(spark, f"{sink}/rejects", "partition int, offset long, reason string, missing string, batch long")
    return rows.select("partition", "offset", "reason", F.split("missing", ";").alias("missing"))
