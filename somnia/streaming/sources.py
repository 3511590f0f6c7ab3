"""Stream sources: a Kafka topic, or a folder of archived topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from somnia.sources.tables import TOPIC_SCHEMA


def topic_stream(
    spark: SparkSession,
    source: str,
    kafka_servers: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of the intake topic as a stream, in Kafka's source schema.

    With ``kafka_servers`` the topic ``source`` is subscribed from the
    earliest offset, tolerating expired offsets (needs Spark's Kafka
    connector on the classpath).  Otherwise ``source`` is a folder of Parquet
    files holding archived records with the same columns.
    """
    if kafka_servers:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", source)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
            .load()
        )
    return folder_stream(spark, source, TOPIC_SCHEMA, max_files_per_trigger)


def folder_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files of a folder as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(query) -> None:
    """Wait until a query started with an ``availableNow`` trigger has consumed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
