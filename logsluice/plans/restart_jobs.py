"""Relay, fan-out and catch-up jobs that are complete after a stop at any point.

The jobs rehearse a stop by default and are started again: the relay and the fan-out
break off before the first commit, the catch-up between two batches. Pass ``None`` or
``False`` to run without it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.operators import offsets as off
from logsluice.operators.access_log import attach_batch_range, batch_ranges, log_documents, relay_lines, wide_rows
from logsluice.operators.keyed import read_batches, read_folder, write_batch
from logsluice.plans.common import ACCESS_TABLE, ACCESS_TOPICS
from logsluice.plans.ingest_jobs import RELAY_GROUP, WIDE_GROUP, archive_rows
from logsluice.schemas import ENVELOPE
from logsluice.sources.offset_ranges import range_stream
from logsluice.sources.streams import message_stream
from logsluice.sources.tables import distinct_messages, read_messages, read_table
from logsluice.streaming.positions import GroupPositions
from logsluice.streaming.runner import CommitLog, drain, positioned_ingest

ACCESS_LOG_FAN_OUT_SQL = """
WITH b AS (
    SELECT "topic", "partition", arg_max(earliest, captured_at) AS earliest, arg_max(latest, captured_at) AS latest
    FROM topic_bounds WHERE "topic" = 'weblog' GROUP BY ALL
), c AS (
    SELECT "topic", "partition", arg_max("offset", (batch_time, "offset")) AS stored
    FROM consumer_offsets WHERE group_id = 'wide-ingest' GROUP BY ALL
), s AS (
    SELECT b."topic", b."partition", least(greatest(coalesce(stored, earliest), earliest), latest) AS start
    FROM b LEFT JOIN c USING ("topic", "partition")
), m AS (
    SELECT DISTINCT "topic", "partition", "offset",
           coalesce(len(string_split(replace(value, '<<<!>>>', ''), ',')) >= 14, false) AS valid
    FROM access_messages
)
SELECT s."topic", s."partition", s.start, count(m."offset") AS messages, count(m."offset") AS wide_rows,
       count(m."offset") AS documents, count(*) FILTER (WHERE m.valid) AS archived,
       count(*) FILTER (WHERE m.valid) AS relayed, coalesce(max(m."offset") + 1, s.start) AS next_offset
FROM s LEFT JOIN m ON s."topic" = m."topic" AND s."partition" = m."partition" AND m."offset" >= s.start
GROUP BY s."topic", s."partition", s.start
"""

CATCH_UP_GROUP = "doc-ingest"
#: 100 messages per second and partition, in batches of four seconds.
CATCH_UP_LIMIT = 400

OUTAGE_CATCH_UP_SQL = """
WITH b AS (
    SELECT "topic", "partition", arg_max(earliest, captured_at) AS earliest, arg_max(latest, captured_at) AS latest
    FROM topic_bounds WHERE "topic" = 'weblog' GROUP BY ALL
), c AS (
    SELECT "topic", "partition", arg_max("offset", (batch_time, "offset")) AS stored
    FROM consumer_offsets WHERE group_id = 'doc-ingest' GROUP BY ALL
), s AS (
    SELECT b."topic", b."partition", latest, least(greatest(coalesce(stored, earliest), earliest), latest) AS start
    FROM b LEFT JOIN c USING ("topic", "partition")
), k AS (SELECT *, unnest(range(0, CAST(ceil((latest - start) / 400.0) AS BIGINT))) AS batch_id FROM s),
r AS (
    SELECT "topic", "partition", batch_id, start + 400 * batch_id AS from_offset,
           least(start + 400 * (batch_id + 1), latest) AS until_offset FROM k
), m AS (SELECT DISTINCT "topic", "partition", "offset" FROM access_messages)
SELECT batch_id, r."partition", from_offset, until_offset, count(m."offset") AS messages
FROM r LEFT JOIN m ON r."topic" = m."topic" AND r."partition" = m."partition"
                  AND m."offset" >= from_offset AND m."offset" < until_offset
GROUP BY ALL
"""


class Stopped(Exception):
    """Raised inside a batch to break it off where a failure would hurt most."""


def _run_through(run: Callable[[], object]) -> None:
    """Start a streaming job, and once more if it was broken off on purpose."""
    try:
        run()
    except StreamingQueryException as stop:
        if Stopped.__name__ not in str(stop):
            raise
        run()


def access_log_fan_out(
    spark: SparkSession,
    root: str,
    group: str = WIDE_GROUP,
    topic: str = "weblog",
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    stop_after_output: int | None = 2,
) -> DataFrame:
    """Feed the wide table, the document collection, the archive and the relay topic from one stream.

    Each batch writes all four outputs under its own number and commits once, after
    the last. A batch that breaks off between two outputs is not committed, so it runs
    again and replaces what it had written. Returns, per partition with bounds, where
    the group started, what each output holds and where the group stands.
    """
    run = target or new_run_dir(spark, "access_log_fan_out")
    commits = CommitLog(spark, f"{run}/commits")
    outputs: dict[str, Callable[[DataFrame], DataFrame]] = {
        "wide_rows": lambda batch: wide_rows(batch, group).drop("_seq"),
        "documents": lambda batch: log_documents(attach_batch_range(batch), group),
        "archived": archive_rows,
        "relayed": lambda batch: relay_lines(batch, group),
    }
    stops = [stop_after_output]

    def write(batch: DataFrame, batch_id: int) -> None:
        for number, (name, shape) in enumerate(outputs.items(), 1):
            folders = ["dayid", "hourid"] if name == "archived" else None
            write_batch(shape(batch), f"{run}/{name}", batch_id, folders, "orc" if name == "archived" else "parquet")
            if number in stops:
                stops.clear()
                raise Stopped(f"after {name}")

    starts = off.start_positions(read_table(spark, root, "consumer_offsets"), read_table(spark, root, "topic_bounds"), group, [topic])

    def ingest() -> None:
        stream = off.read_from(message_stream(spark, root, ACCESS_TABLE, [topic], max_files_per_trigger), starts)
        positioned_ingest(spark, stream, group, f"{run}/checkpoint", commits, write)

    _run_through(ingest)
    report = starts.select(*off.PARTITION_KEY, "start")
    empty = spark.createDataFrame([], ENVELOPE)
    for name, shape in outputs.items():
        table = read_batches(spark, f"{run}/{name}", "orc" if name == "archived" else "parquet", like=shape(empty))
        columns = {"wide_rows": ("topic", "part", "offset"), "relayed": ("source_topic", "source_partition", "source_offset")}
        key = [F.col(c).cast(t) for c, t in zip(columns.get(name, ("topic", "partition", "offset")), ("string", "int", "long"))]
        messages = table.select(*[c.alias(n) for c, n in zip(key, ("topic", "partition", "offset"))]).distinct()
        report = report.join(messages.groupBy(*off.PARTITION_KEY).agg(F.count("*").alias(name)), off.PARTITION_KEY, "left")
    report = report.join(commits.processed(group), off.PARTITION_KEY, "left")
    report = report.join(commits.positions(group), off.PARTITION_KEY, "left").fillna(0, ["messages", *outputs])
    return report.select(*off.PARTITION_KEY, "start", "messages", *outputs, F.coalesce("position", "start").alias("next_offset"))


def access_log_relay_restart(
    spark: SparkSession,
    root: str,
    group: str = RELAY_GROUP,
    topics: list[str] = ACCESS_TOPICS,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    stop_before_commit: bool = True,
) -> DataFrame:
    """Relay valid access-log lines to an output topic that only ever grows, at least once each.

    The group's position is committed after a batch is published. A stop in between
    leaves the batch published and the position behind it, so the next start, which
    has a checkpoint of its own, publishes it again under the same keys. Returns the
    messages of the output topic with the number of copies.
    """
    run = target or new_run_dir(spark, "access_log_relay_restart")
    positions = GroupPositions(spark, f"{run}/positions")
    stops = [stop_before_commit]

    def relay() -> None:
        known = positions.before(group).withColumnRenamed("stored", "own")
        stored = off.group_positions(read_table(spark, root, "consumer_offsets"), group, topics)
        both = stored.join(known, off.PARTITION_KEY, "full").select(*off.PARTITION_KEY, F.coalesce("own", "stored").alias("stored"))
        starts = off.repair_offsets(off.newest_bounds(read_table(spark, root, "topic_bounds").where(F.col("topic").isin(topics))), both)
        last = positions.last()

        def publish(batch: DataFrame, batch_id: int) -> None:
            messages = distinct_messages(batch).persist()
            try:
                if messages.isEmpty():
                    return
                relay_lines(messages, group).write.mode("append").parquet(f"{run}/relay_topic")
                if any(stops):
                    stops.clear()
                    raise Stopped("before the commit")
                positions.commit(batch_ranges(messages).select(*off.PARTITION_KEY, F.col("until").alias("offset")), group, last + 1 + batch_id)
            finally:
                messages.unpersist()

        stream = off.read_from(message_stream(spark, root, ACCESS_TABLE, topics, max_files_per_trigger), starts)
        drain(stream.writeStream.foreachBatch(publish), new_run_dir(spark, "access_log_relay_restart"))

    _run_through(relay)
    relay_lines(spark.createDataFrame([], ENVELOPE), group).write.mode("append").parquet(f"{run}/relay_topic")
    published = spark.read.parquet(f"{run}/relay_topic")
    return published.groupBy("source_topic", "source_partition", "source_offset", "key", "value").agg(F.count("*").alias("copies"))


def _backlog(messages: DataFrame, starts: DataFrame, limit: int, first: int, path: str) -> None:
    """Lay out the messages behind a group by the number of the batch that will load them, copies dropped.

    One pass over the topic, so that a batch opens only its own folder, in whatever
    order the topic is stored. A batch has at most ``limit`` messages of a partition.
    """
    number = F.floor((F.col("offset") - F.col("start")) / limit).cast("long") + first
    behind = messages.join(F.broadcast(starts), off.PARTITION_KEY).where("offset >= start AND offset < latest")
    numbered = behind.select(*messages.columns, number.alias("number")).repartition("number")
    distinct_messages(numbered).write.partitionBy("number").parquet(path)


def outage_catch_up(
    spark: SparkSession,
    root: str,
    group: str = CATCH_UP_GROUP,
    topic: str = "weblog",
    limit: int = CATCH_UP_LIMIT,
    target: str | None = None,
    stop_after_batches: int | None = 1,
) -> DataFrame:
    """Bring a group up to date with at most ``limit`` offsets of each partition per batch.

    Each batch writes its messages to ``target``/messages and then commits where it
    ended. A start needs no checkpoint of the one before: it goes on from the group's
    commits, and so do the numbers of the batches. Returns, per batch and partition,
    the range of offsets and the messages in it.
    """
    run = target or new_run_dir(spark, "outage_catch_up")
    positions = GroupPositions(spark, f"{run}/positions")
    bounds = off.newest_bounds(read_table(spark, root, "topic_bounds").where(F.col("topic") == topic))
    stored = off.group_positions(read_table(spark, root, "consumer_offsets"), group, [topic])
    messages = read_messages(spark, root, [ACCESS_TABLE], [topic], distinct=False, columns=["key", "value", "timestamp"])
    stops = [stop_after_batches]

    def starts() -> DataFrame:
        own = positions.before(group).withColumnRenamed("stored", "own")
        known = stored.join(own, off.PARTITION_KEY, "full").select(*off.PARTITION_KEY, F.coalesce("own", "stored").alias("stored"))
        return bounds.join(known, off.PARTITION_KEY, "left").select(
            *off.PARTITION_KEY, F.least(F.greatest(F.coalesce("stored", "earliest"), "earliest"), "latest").alias("start"), "latest"
        )

    # Batches end where their commits say, so a start after a stop finds the same batches here.
    backlog = f"{new_run_dir(spark, 'outage_catch_up')}/backlog"
    _backlog(messages, starts(), limit, positions.last() + 1, backlog)

    def catch_up() -> None:
        first = positions.last() + 1

        def load(planned: DataFrame, _: int) -> None:
            ranges = planned.collect()  # one row per partition of the topic
            if not ranges:
                return
            number = first + ranges[0]["step"]
            if number in stops:
                stops.clear()
                raise Stopped(f"before batch {number}")
            write_batch(read_folder(spark, f"{backlog}/number={number}", messages), f"{run}/messages", number)
            positions.commit_ranges([row[1:] for row in ranges], group, number)

        stream = range_stream(spark, starts(), limit).writeStream.foreachBatch(load)
        query = stream.option("checkpointLocation", new_run_dir(spark, "outage_catch_up")).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    _run_through(catch_up)
    loaded = read_batches(spark, f"{run}/messages", like=messages.limit(0)).groupBy("batch_id", *off.PARTITION_KEY)
    report = positions.ranges(group).join(loaded.agg(F.count("*").alias("messages")), ["batch_id", *off.PARTITION_KEY], "left")
    return report.fillna(0, ["messages"]).select("batch_id", "partition", "from_offset", "until_offset", "messages")
