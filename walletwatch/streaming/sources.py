"""Streaming sources: the transaction topic and the stored rows.

The topic is read from Kafka when the connector is on the classpath, or as
a stream of Parquet files carrying the same record columns (key, value,
topic, partition, offset, timestamp, timestampType).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic. By default only records arriving after the start are read, and
    offsets lost to retention are skipped instead of failing the query."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load()


def file_stream(
    spark: SparkSession,
    path: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of Parquet files. ``path`` is a folder, or one table file inside a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        # A single table file: stream its folder, keeping only that file.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish keyed messages (``key``, ``value`` text columns) to a topic in one batch write.

    Pairs with :func:`walletwatch.sources.messages.encode_messages` to replay
    history. Needs the Kafka connector on the classpath.
    """
    (
        messages.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
