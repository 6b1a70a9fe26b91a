"""Sinks for streaming and batch output beyond keyed tables.

Topics are published through Spark's Kafka sink when the connector is on the
class path. That sink is at-least-once, so rows carry the replay-stable
message id as key and consumers drop a message they have already seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def publish_batch(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a batch of (key, value) rows to a topic."""
    (
        df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_stream(df: DataFrame, bootstrap_servers: str, topic: str) -> DataStreamWriter:
    """A stream writer publishing (key, value) rows to a topic; start it with a checkpoint."""
    return (
        df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )


def console_stream(df: DataFrame, rows: int = 20) -> DataStreamWriter:
    """A stream writer printing every batch in full (for inspection, not production)."""
    return df.writeStream.format("console").option("truncate", "false").option("numRows", rows)
