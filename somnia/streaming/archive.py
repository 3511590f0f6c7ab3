"""Archive the intake topic: decode every record once into an appended Parquet sink.

The stream de-duplicates on ``(partition, offset)``, decodes the JSON value
into the twelve typed intake fields and appends each micro-batch to a
Parquet folder.  Spark's file sink commits each batch in its own log and the
checkpoint records consumed input, so a restart neither loses nor repeats a
record.  De-duplication keeps ranges of offsets; a Kafka source needs none
(``deduplicate=False``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnia.streaming.offsets import decoded_stream


def start_archive(
    topic: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "5 seconds",
    deduplicate: bool = True,
):
    """Start appending decoded records to ``sink``; returns the ``StreamingQuery``.

    ``deduplicate=False`` for a source that never repeats a record (Kafka).
    """
    writer = (
        decoded_stream(topic, deduplicate)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(sink)


def read_archive(spark: SparkSession, sink: str) -> DataFrame:
    """The archive as committed so far (files listed in the sink's log)."""
    return spark.read.parquet(sink)
