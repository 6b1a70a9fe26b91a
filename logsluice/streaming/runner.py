"""Streaming execution helpers.

Spark's checkpoint decides where a running query restarts: the source
progress and the state of stateful operators live there. Sinks written from
``foreachBatch`` are made replay-safe by writing each batch to its own
``batch_id`` partition (a replayed batch replaces itself) or by keyed upserts.
A separate commit log records each group's until-offsets after the output is
written; it serves audit, lag and repair, and lets a new query resume where an
old one stopped.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from logsluice.operators.access_log import batch_ranges
from logsluice.operators.keyed import read_batches, write_batch
from logsluice.operators.offsets import newest_commits
from logsluice.sources.tables import distinct_messages
from logsluice.schemas import OFFSETS

PROCESSED = "topic string, partition int, block long, offsets binary, group_id string, span long"
#: Blocks of processed offsets that share a folder.
BLOCKS_IN_SPAN = 16


def _span(block: str) -> Column:
    return F.floor(F.col(block) / BLOCKS_IN_SPAN)


def drain(writer: DataStreamWriter, checkpoint: str, timeout_seconds: int | None = None) -> StreamingQuery:
    """Run a streaming query until everything available now is processed.

    With an existing checkpoint the query resumes from it, so a stopped query
    neither loses nor repeats input.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    ended = query.awaitTermination(timeout_seconds)
    error = query.exception()
    if error is not None:
        raise error
    if timeout_seconds is not None and not ended:
        query.stop()
        raise TimeoutError(f"input left after {timeout_seconds} seconds; run again to go on from {checkpoint}")
    return query


def run_some_batches(
    writer: DataStreamWriter, checkpoint: str, batches: int, timeout_seconds: float = 600.0
) -> StreamingQuery:
    """Run a streaming query until it has finished ``batches`` micro-batches, then stop it.

    The stop may interrupt a later batch; restarting from ``checkpoint``
    resumes after the last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
    deadline = time.monotonic() + timeout_seconds
    try:
        while time.monotonic() < deadline:
            error = query.exception()
            if error is not None:
                raise error
            progress = query.lastProgress
            if progress is not None and progress["batchId"] >= batches - 1:
                break
            time.sleep(0.2)
        else:
            raise TimeoutError(f"fewer than {batches} batches in {timeout_seconds} seconds")
    finally:
        query.stop()
    return query


class CommitLog:
    """Committed positions of consumer groups, one row per (group, topic, partition) and batch.

    ``offset`` is the next offset to read (the batch's until-offset). Batches
    are written to their own partition, so committing a replayed batch again
    changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.blocks_like = spark.createDataFrame([], PROCESSED)

    def _processed(self, group: str) -> DataFrame:
        blocks = read_batches(self.spark, f"{self.path}-processed", like=self.blocks_like)
        return blocks.where(F.col("group_id") == group)

    def commit(self, batch: DataFrame, group: str, batch_id: int, metadata: str | None = None) -> None:
        """Store the until-offset of every partition present in ``batch``."""
        ranges = batch_ranges(batch)
        rows = ranges.select(
            F.lit(group).alias("group_id"),
            "topic",
            "partition",
            F.col("until").alias("offset"),
            F.current_timestamp().alias("batch_time"),
            F.lit(metadata).cast("string").alias("metadata"),
        )
        processed = batch.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets")
        )
        processed = processed.withColumns({"group_id": F.lit(group), "span": _span("block")}).repartition("span")
        write_batch(processed, f"{self.path}-processed", batch_id, ["span"])
        write_batch(rows, self.path, batch_id)

    def unprocessed(self, batch: DataFrame, group: str, batch_id: int) -> DataFrame:
        """The messages of ``batch`` that no earlier batch of the group has processed.

        Offsets may reach the stream in any order. Processed offsets are kept as
        one bit each, in blocks of 32,768. Blocks lie in folders by their number,
        so only files near the batch's own offsets are opened, however many
        batches there were.
        """
        block, bit = F.bitmap_bucket_number("offset"), F.bitmap_bit_position("offset")
        lowest, highest = batch.agg(F.min(block), F.max(block)).first()
        if lowest is None:
            return batch
        earlier = (
            self._processed(group)
            .where(F.col("batch_id") < batch_id)
            .where(F.col("span").between(lowest // BLOCKS_IN_SPAN, highest // BLOCKS_IN_SPAN))
            .where(F.col("block").between(F.lit(lowest), F.lit(highest)))
            .groupBy("topic", "partition", "block")
            .agg(F.bitmap_or_agg("offsets").alias("offsets"))
        )
        byte = F.conv(F.hex(F.expr("substring(offsets, int(bit div 8) + 1, 1)")), 16, 10).cast("int")
        done = F.expr("shiftright(byte, int(bit % 8)) & 1") == 1
        return (
            batch.withColumn("block", block)
            .withColumn("bit", bit)
            .join(earlier, ["topic", "partition", "block"], "left")
            .withColumn("byte", byte)
            .where(~F.coalesce(done, F.lit(False)))
            .select(*batch.columns)
        )

    def history(self) -> DataFrame:
        """Every stored commit."""
        try:
            return read_batches(self.spark, self.path).drop("batch_id")
        except AnalysisException:
            # Nothing committed yet: the log folder does not exist.
            return self.spark.createDataFrame([], OFFSETS)

    def positions(self, group: str) -> DataFrame:
        """The group's position per partition: highest committed until-offset."""
        h = self.history().where(F.col("group_id") == F.lit(group))
        return h.groupBy("topic", "partition").agg(F.max("offset").alias("position"))

    def processed(self, group: str) -> DataFrame:
        """(topic, partition, messages): how many messages of each partition the group has processed."""
        return self._processed(group).groupBy("topic", "partition").agg(F.sum(F.bitmap_count("offsets")).alias("messages"))

    def newest(self) -> DataFrame:
        """Newest commit per (group, topic, partition)."""
        return newest_commits(self.history())


def positioned_ingest(
    spark: SparkSession,
    stream: DataFrame,
    group: str,
    checkpoint: str,
    commits: CommitLog,
    write: Callable[[DataFrame, int], None],
    timeout_seconds: int | None = None,
    stop_after_batches: int | None = None,
) -> StreamingQuery:
    """Run an ingest stream: per batch drop repeats, write, then commit until-offsets.

    Empty batches write nothing and commit nothing. ``write(batch, batch_id)``
    must be replay-safe for its ``batch_id``. With ``stop_after_batches`` the
    query is stopped once that many batches are done, as an operator would stop
    it; by default it runs until everything available is processed.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = commits.unprocessed(distinct_messages(batch), group, batch_id).persist()
        try:
            if fresh.isEmpty():
                return
            write(fresh, batch_id)
            commits.commit(fresh, group, batch_id)
        finally:
            fresh.unpersist()

    writer = stream.writeStream.foreachBatch(on_batch)
    if stop_after_batches:
        return run_some_batches(writer, checkpoint, stop_after_batches)
    return drain(writer, checkpoint, timeout_seconds)
