"""Streaming readers.

A topic is read either from a broker (``format("kafka")``) or from a landing
folder of Parquet files holding message envelopes. Both give the envelope
schema, so every operator downstream is the same.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsluice.schemas import ENVELOPE


def table_stream(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` from folder ``root``.

    The table is a file or a folder of part files, ``name.parquet``. Files or
    folders named ``name-*.parquet`` beside it join the stream as they land.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root}/{name}{{.parquet,-*.parquet}}")


def message_stream(
    spark: SparkSession,
    root: str,
    name: str,
    topics: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of message envelopes, optionally only some topics."""
    df = table_stream(spark, root, name, ENVELOPE, max_files_per_trigger)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    group: str | None = None,
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to broker topics and decode key and value as text (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    if starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )
