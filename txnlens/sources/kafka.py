"""The transaction topic on Kafka: subscribe and publish.

Needs the Spark Kafka connector on the classpath. Reading starts at the
earliest offset when the query has no saved progress; afterwards the
streaming checkpoint, not a consumer group, says where to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.events import encode_event
from txnlens.schema import BASE_COLUMNS


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Messages as ``log_offset``, ``publish_ts`` and ``value`` (UTF-8 text), in offset order per partition."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("publish_ts"),
        F.col("value").cast("string").alias("value"),
    )


def producer_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Publish settings: every replica acknowledges, failed sends retry three times."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "3",
    }


def as_messages(df: DataFrame) -> DataFrame:
    """Unkeyed messages: one JSON body per row, no key column."""
    return df.select(encode_event(BASE_COLUMNS).alias("value"))


def publish(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a table as unkeyed JSON messages."""
    as_messages(df).write.format("kafka").options(**producer_options(bootstrap_servers, topic)).save()


def publish_stream(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish a stream as unkeyed JSON messages; returns the running query."""
    return (
        as_messages(df)
        .writeStream.format("kafka")
        .options(**producer_options(bootstrap_servers, topic))
        .option("checkpointLocation", checkpoint)
        .start()
    )
