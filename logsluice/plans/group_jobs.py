"""Jobs that go on from a group's committed positions, and jobs that move these positions.

Each job keeps its output and the positions in the folder ``target``; without one, it
starts in a new folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.functions.time import utc_day
from logsluice.operators import offsets as off
from logsluice.operators.access_log import parse_access_log
from logsluice.operators.keyed import read_batches, write_batch
from logsluice.plans.common import ACCESS_TABLE, ACCESS_TOPICS
from logsluice.schemas import ACCESS_LOG_COLUMNS
from logsluice.sources.tables import MESSAGE_KEY, distinct_messages, read_messages, read_table
from logsluice.streaming.positions import GroupPositions

DAILY_GROUP = "daily-load"
REWIND_GROUP = "wide-ingest"
REWIND_TO = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
EPOCH = dt.date(1970, 1, 1)
REPORT = "topic string, partition int, start long, until long, messages long, loaded long, skipped long"

DAILY_LOG_LOAD_SQL = """
WITH b AS (
    SELECT CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS day, "topic", "partition",
           arg_max(earliest, captured_at) AS earliest, arg_max(latest, captured_at) AS latest
    FROM topic_bounds WHERE "topic" IN ('weblog', 'weblog_edge') GROUP BY ALL
), c AS (
    SELECT *, lag(latest) OVER (PARTITION BY "topic", "partition" ORDER BY day) AS stored FROM b
), s AS (
    SELECT *, least(greatest(coalesce(stored, earliest), earliest), latest) AS start FROM c
), m AS (
    SELECT DISTINCT "topic", "partition", "offset",
           coalesce(len(string_split(replace(value, '<<<!>>>', ''), ',')) >= 14, false) AS valid
    FROM access_messages
)
SELECT s.day, s."topic", s."partition", s.start, s.latest AS until, count(m."offset") AS messages,
       count(*) FILTER (WHERE m.valid) AS loaded, greatest(coalesce(s.earliest - s.stored, 0), 0) AS skipped
FROM s LEFT JOIN m ON s."topic" = m."topic" AND s."partition" = m."partition"
                  AND m."offset" >= s.start AND m."offset" < s.latest
GROUP BY ALL
"""

GROUP_REWIND_TO_TIME_SQL = """
WITH b AS (
    SELECT "topic", "partition", arg_max(earliest, captured_at) AS earliest, arg_max(latest, captured_at) AS latest
    FROM topic_bounds WHERE "topic" = 'weblog' GROUP BY ALL
), c AS (
    SELECT "topic", "partition", arg_max("offset", (batch_time, "offset")) AS committed
    FROM consumer_offsets WHERE group_id = 'wide-ingest' GROUP BY ALL
), m AS (SELECT DISTINCT "topic", "partition", "offset", "timestamp" FROM access_messages),
f AS (
    SELECT "topic", "partition", min("offset") AS first_after FROM m
    WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ALL
), n AS (
    SELECT b."topic", b."partition", committed, coalesce(first_after, latest) AS first_after,
           least(greatest(least(coalesce(committed, first_after, latest), coalesce(first_after, latest)), earliest), latest)
               AS new_offset
    FROM b LEFT JOIN c USING ("topic", "partition") LEFT JOIN f USING ("topic", "partition")
)
SELECT n.*, count(m."offset") AS replayed
FROM n LEFT JOIN m ON n."topic" = m."topic" AND n."partition" = m."partition"
                  AND m."offset" >= n.new_offset AND m."offset" < n.committed
GROUP BY ALL
"""


def load_day(
    spark: SparkSession, root: str, day: dt.date, target: str, group: str = DAILY_GROUP, topics: list[str] = ACCESS_TOPICS
) -> None:
    """Load what came to the topics up to the last bounds of ``day`` since the group's last commit.

    The run needs no checkpoint of an earlier one. Valid lines go to the table
    ``target``/lines, a line per partition to ``target``/runs, and then the end of the
    read range becomes the group's position. A run that stopped half way can be
    repeated: it starts from the commits before its day and replaces its own output.
    """
    run = (day - EPOCH).days
    positions = GroupPositions(spark, f"{target}/positions")
    captured = read_table(spark, root, "topic_bounds").where(
        F.col("topic").isin(topics) & (utc_day(F.col("captured_at")) == F.lit(day))
    )
    ranges = off.newest_bounds(captured).join(positions.before(group, run), off.PARTITION_KEY, "left").select(
        *off.PARTITION_KEY,
        F.least(F.greatest(F.coalesce("stored", "earliest"), "earliest"), "latest").alias("start"),
        F.col("latest").alias("until"),
        F.greatest(F.coalesce(F.col("earliest") - F.col("stored"), F.lit(0)), F.lit(0)).alias("skipped"),
    )
    messages = read_messages(spark, root, [ACCESS_TABLE], topics=topics, distinct=False, columns=["value"])
    # One range per topic partition, so it is broadcast.
    unread = messages.join(F.broadcast(ranges), off.PARTITION_KEY).where(
        (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("until"))
    )
    lines = distinct_messages(parse_access_log(unread, keep=MESSAGE_KEY)).persist()
    try:
        write_batch(lines.where("valid").drop("valid"), f"{target}/lines", run)
        counts = lines.groupBy(*off.PARTITION_KEY).agg(F.count("*").alias("messages"), F.count_if("valid").alias("loaded"))
        report = ranges.join(counts, off.PARTITION_KEY, "left").fillna(0, ["messages", "loaded"])
        write_batch(report.select("topic", "partition", "start", "until", "messages", "loaded", "skipped"), f"{target}/runs", run)
    finally:
        lines.unpersist()
    positions.commit(ranges.select(*off.PARTITION_KEY, F.col("until").alias("offset")), group, run)


def daily_log_load(
    spark: SparkSession, root: str, group: str = DAILY_GROUP, topics: list[str] = ACCESS_TOPICS, target: str | None = None
) -> DataFrame:
    """Load the access log in one run per day with bounds; each run continues from the group's last commit.

    Returns one row per run and partition: the offsets read, the messages and valid lines
    among them, and how many offsets were gone before the group could read them.
    """
    target = target or new_run_dir(spark, "daily_log_load")
    captured = read_table(spark, root, "topic_bounds").where(F.col("topic").isin(topics))
    for row in captured.select(utc_day(F.col("captured_at")).alias("day")).distinct().orderBy("day").collect():
        load_day(spark, root, row["day"], target, group, topics)
    runs = read_batches(spark, f"{target}/runs", like=spark.createDataFrame([], REPORT))
    day = F.date_from_unix_date(F.col("batch_id").cast("int")).alias("day")
    return runs.select(day, "topic", "partition", "start", "until", "messages", "loaded", "skipped")


def loaded_lines(spark: SparkSession, target: str) -> DataFrame:
    """The valid lines that all daily runs have written to ``target``."""
    like = spark.createDataFrame([], "topic string, partition int, offset long, " + ", ".join(f"{c} string" for c in ACCESS_LOG_COLUMNS))
    return read_batches(spark, f"{target}/lines", like=like).drop("batch_id")


def group_rewind_to_time(
    spark: SparkSession,
    root: str,
    group: str = REWIND_GROUP,
    topic: str = "weblog",
    time: dt.datetime = REWIND_TO,
    target: str | None = None,
) -> DataFrame:
    """Move a group back to the first message produced at or after ``time``, and report what it will read again.

    The position never moves forward, except into the broker's bounds, so no unread
    message is skipped. It is stored in ``target``/positions, where jobs of the group find it.
    """
    target = target or new_run_dir(spark, "group_rewind_to_time")
    bounds = off.newest_bounds(read_table(spark, root, "topic_bounds").where(F.col("topic") == topic))
    stored = off.group_positions(read_table(spark, root, "consumer_offsets"), group, [topic])
    messages = read_messages(spark, root, [ACCESS_TABLE], topics=[topic], distinct=False, columns=["timestamp"])
    later = messages.where(F.col("timestamp") >= F.lit(time)).groupBy(*off.PARTITION_KEY).agg(F.min("offset").alias("first"))
    first_after = F.coalesce("first", "latest")
    wanted = F.least(F.coalesce("stored", first_after), first_after)
    moved = bounds.join(stored, off.PARTITION_KEY, "left").join(later, off.PARTITION_KEY, "left").select(
        *off.PARTITION_KEY,
        F.col("stored").alias("committed"),
        first_after.alias("first_after"),
        F.least(F.greatest(wanted, "earliest"), "latest").alias("new_offset"),
    )
    again = distinct_messages(
        messages.select(*MESSAGE_KEY)
        .join(F.broadcast(moved), off.PARTITION_KEY)
        .where((F.col("offset") >= F.col("new_offset")) & (F.col("offset") < F.col("committed")))
        .select(*MESSAGE_KEY)
    )
    counts = again.groupBy(*off.PARTITION_KEY).agg(F.count("*").alias("replayed"))
    report = moved.join(counts, off.PARTITION_KEY, "left").fillna(0, ["replayed"])
    GroupPositions(spark, f"{target}/positions").commit(moved.withColumn("offset", F.col("new_offset")), group, 0)
    return report
