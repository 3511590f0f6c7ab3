"""Publishing records to the intake topic: Kafka, or a folder of topic-shaped Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def as_topic_records(
    df: DataFrame,
    value: Column,
    key: Column,
    topic: str,
    partition: Column,
    offset: Column,
    timestamp: Column,
) -> DataFrame:
    """Rows shaped like Kafka records: UTF-8 key and value bytes with their position."""
    return df.select(
        key.cast("string").cast("binary").alias("key"),
        value.cast("string").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        partition.cast("int").alias("partition"),
        offset.cast("long").alias("offset"),
        timestamp.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_records(records: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Send every record to a Kafka topic, or append it to a topic folder.

    With ``kafka_servers`` the ``target`` topic receives each row's key and
    value (Spark's Kafka connector assigns partitions and offsets).  Without
    it, the rows are appended as Parquet files to the folder ``target``,
    which a stream job reads as new files arrive.
    """
    if kafka_servers:
        (
            records.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", target)
            .save()
        )
        return
    records.select(*TOPIC_COLUMNS).write.mode("append").parquet(target)


def publish_json_lines(df: DataFrame, value: str, target: str) -> None:
    """Append one JSON text per row to a JSON-lines folder."""
    df.select(F.col(value).alias("value")).write.mode("append").text(target)
