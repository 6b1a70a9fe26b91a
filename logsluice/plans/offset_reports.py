"""Consumer offset reports: positions, lag, regressions, range checks, repair and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.operators import offsets as off
from logsluice.operators.keyed import read_batches, write_batch
from logsluice.plans.common import ACCESS_TABLE, ACCESS_TOPICS
from logsluice.sources.tables import read_messages, read_table
from logsluice.streaming.positions import GroupPositions

UTC = dt.timezone.utc
# Point in time at which retention and snapshot jobs are evaluated.
AS_OF = dt.datetime(2026, 3, 9, tzinfo=UTC)
# Stored offset history is kept this many days.
RETENTION_DAYS = 30
RELAY_GROUP = "relay-main"

NEWEST_COMMITS_SQL = """
SELECT group_id, "topic", "partition", arg_max("offset", (batch_time, "offset")) AS "offset",
       max(batch_time) AS batch_time
FROM consumer_offsets GROUP BY ALL
"""

COMMITTED_OFFSETS_SQL = f"""
SELECT group_id, "topic", "partition", "offset", batch_time AT TIME ZONE 'UTC' AS batch_time FROM ({NEWEST_COMMITS_SQL})
"""

NEWEST_BOUNDS_SQL = """
SELECT "topic", "partition", arg_max(earliest, captured_at) AS earliest, arg_max(latest, captured_at) AS latest
FROM topic_bounds GROUP BY ALL
"""

CONSUMER_LAG_SQL = f"""
WITH b AS ({NEWEST_BOUNDS_SQL}), c AS ({NEWEST_COMMITS_SQL}),
g AS (SELECT DISTINCT group_id, "topic" FROM consumer_offsets)
SELECT g.group_id, g."topic", b."partition", c."offset" AS committed, b.latest,
       coalesce(b.latest - c."offset", b.latest - b.earliest) AS lag
FROM g JOIN b ON g."topic" = b."topic"
LEFT JOIN c ON c.group_id = g.group_id AND c."topic" = g."topic" AND c."partition" = b."partition"
"""

CONSUMER_LAG_HISTORY_SQL = """
WITH g AS (SELECT DISTINCT group_id, "topic" FROM consumer_offsets),
caps AS (SELECT g.group_id, b."topic", b."partition", b.captured_at, b.earliest, b.latest
         FROM g JOIN topic_bounds b ON g."topic" = b."topic"),
c AS (SELECT group_id, "topic", "partition", batch_time, max("offset") AS "offset" FROM consumer_offsets GROUP BY ALL),
j AS (SELECT caps.*, c."offset" AS committed FROM caps ASOF LEFT JOIN c
      ON caps.group_id = c.group_id AND caps."topic" = c."topic" AND caps."partition" = c."partition"
      AND caps.captured_at >= c.batch_time)
SELECT group_id, "topic", "partition", captured_at AT TIME ZONE 'UTC' AS captured_at, committed, latest,
       coalesce(latest - committed, latest - earliest) AS lag
FROM j
"""

OFFSET_COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, "topic", "partition", batch_time, "offset" FROM consumer_offsets),
l AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, "topic", "partition" ORDER BY batch_time, "offset") AS previous_offset FROM c)
SELECT group_id, "topic", "partition", batch_time AT TIME ZONE 'UTC' AS batch_time, "offset", previous_offset
FROM l WHERE "offset" < previous_offset
"""

OUT_OF_RANGE_COMMITS_SQL = """
WITH c AS (SELECT DISTINCT group_id, "topic", "partition", batch_time, "offset" FROM consumer_offsets),
j AS (SELECT c.*, b.earliest, b.latest FROM c ASOF LEFT JOIN topic_bounds b
      ON c."topic" = b."topic" AND c."partition" = b."partition" AND c.batch_time >= b.captured_at),
r AS (SELECT *, CASE WHEN earliest IS NULL THEN 'no_bounds' WHEN "offset" < earliest THEN 'below_earliest'
                     WHEN "offset" > latest THEN 'above_latest' END AS reason FROM j)
SELECT group_id, "topic", "partition", batch_time AT TIME ZONE 'UTC' AS batch_time, "offset", earliest, latest, reason
FROM r WHERE reason IS NOT NULL
"""

OFFSET_REPAIR_REPORT_SQL = f"""
WITH b AS (SELECT * FROM ({NEWEST_BOUNDS_SQL}) WHERE "topic" IN ('weblog', 'weblog_edge')),
c AS (SELECT "topic", "partition", "offset" AS stored FROM ({NEWEST_COMMITS_SQL})
      WHERE group_id = 'relay-main' AND "topic" IN ('weblog', 'weblog_edge'))
SELECT b."topic", b."partition", b.earliest, b.latest, c.stored,
       least(greatest(coalesce(c.stored, b.earliest), b.earliest), b.latest) AS start
FROM b LEFT JOIN c ON b."topic" = c."topic" AND b."partition" = c."partition"
"""

OFFSET_REPAIR_SKIPS_SQL = f"""
SELECT "topic", "partition", greatest(start - coalesce(stored, start), 0) AS skipped FROM ({OFFSET_REPAIR_REPORT_SQL})
"""

SNAPSHOT_OFFSET_BOOTSTRAP_SQL = """
WITH h AS (SELECT * FROM consumer_offsets WHERE group_id = 'relay-main' AND "topic" = 'weblog'
           AND batch_time <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
           AND batch_time > TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 30 DAY),
s AS (SELECT "partition", max("offset") AS snap FROM h WHERE batch_time = (SELECT max(batch_time) FROM h) GROUP BY ALL),
cap AS (SELECT max(captured_at) AS t FROM topic_bounds WHERE "topic" = 'weblog'
        AND captured_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'),
cur AS (SELECT "topic", "partition" FROM topic_bounds WHERE "topic" = 'weblog' AND captured_at = (SELECT t FROM cap))
SELECT cur."topic", cur."partition", coalesce(s.snap, 0) AS start FROM cur LEFT JOIN s ON cur."partition" = s."partition"
"""

OFFSET_HISTORY_RETENTION_SQL = """
SELECT group_id, "topic", "partition", "offset", batch_time AT TIME ZONE 'UTC' AS batch_time, metadata
FROM consumer_offsets WHERE batch_time > TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 30 DAY
"""

STORED_OFFSET_RESUME_COUNTS_SQL = f"""
WITH c AS (SELECT "topic", "partition", "offset" AS start FROM ({NEWEST_COMMITS_SQL})
           WHERE group_id = 'relay-main' AND "topic" IN ('weblog', 'weblog_edge')),
m AS (SELECT DISTINCT "topic", "partition", "offset" FROM access_messages),
r AS (SELECT c."topic", c."partition", count(m."offset") AS messages, max(m."offset") + 1 AS nxt
      FROM c LEFT JOIN m ON m."topic" = c."topic" AND m."partition" = c."partition" AND m."offset" >= c.start GROUP BY ALL)
SELECT c."topic", c."partition", c.start, r.messages, coalesce(r.nxt, c.start) AS next_offset
FROM c JOIN r ON c."topic" = r."topic" AND c."partition" = r."partition"
"""


def _offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumer_offsets")


def _bounds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_bounds")


def committed_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Every group's stored position: newest commit per group, topic and partition."""
    return off.newest_commits(_offsets(spark, root)).select("group_id", "topic", "partition", "offset", "batch_time")


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each group's committed position trails each partition it reads."""
    return off.consumer_lag(_offsets(spark, root), _bounds(spark, root))


def consumer_lag_history(spark: SparkSession, root: str) -> DataFrame:
    """Lag of every group on every partition of its topics at each bounds capture, as committed then."""
    return off.lag_history(_offsets(spark, root), _bounds(spark, root))


def offset_commit_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return off.commit_regressions(_offsets(spark, root))


def out_of_range_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits outside the broker's retained range at commit time."""
    return off.out_of_range_commits(_offsets(spark, root), _bounds(spark, root))


def offset_repair_report(
    spark: SparkSession, root: str, group: str = RELAY_GROUP, policy: str | None = "smallest"
) -> DataFrame:
    """Start offset of every existing partition for a group, clamped into the broker's bounds."""
    rep = off.start_positions(_offsets(spark, root), _bounds(spark, root), group, ACCESS_TOPICS, policy)
    return rep.select("topic", "partition", "earliest", "latest", "stored", "start")


def offset_repair_skips(spark: SparkSession, root: str, group: str = RELAY_GROUP) -> DataFrame:
    """How many offsets the clamp skips per partition when the group resumes."""
    rep = off.start_positions(_offsets(spark, root), _bounds(spark, root), group, ACCESS_TOPICS, "smallest")
    return off.clamp_skips(rep)


def snapshot_offset_bootstrap(
    spark: SparkSession, root: str, group: str = RELAY_GROUP, topic: str = "weblog", as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Where a group starts from its newest offset snapshot within 30 days; new partitions at 0."""
    return off.snapshot_starts(_offsets(spark, root), _bounds(spark, root), group, topic, as_of, RETENTION_DAYS)


def offset_history_retention(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rewrite the stored offset history without rows older than 30 days, and read it back."""
    kept = off.offset_history_retained(_offsets(spark, root), as_of, RETENTION_DAYS)
    path = f"{new_run_dir(spark, 'offset_history_retention')}/consumer_offsets"
    kept.write.parquet(path)
    return spark.read.parquet(path)


def stored_offset_resume_counts(
    spark: SparkSession, root: str, group: str = RELAY_GROUP, topics: list[str] = ACCESS_TOPICS, target: str | None = None
) -> DataFrame:
    """Resume a group from its stored offsets as they are, count what each partition delivers, and commit.

    ``next_offset`` is the position the run commits: the highest offset read
    plus one, or the start when nothing was read. It is kept in
    ``target``/positions, where the next run starts. A group without any stored
    offset reads every partition from 0.
    """
    run = target or new_run_dir(spark, "stored_offset_resume_counts")
    positions = GroupPositions(spark, f"{run}/positions")
    number = positions.last() + 1
    stored = off.group_positions(_offsets(spark, root), group, topics)
    own = positions.before(group).withColumnRenamed("stored", "own")
    starts = stored.join(own, off.PARTITION_KEY, "full").select(*off.PARTITION_KEY, F.coalesce("own", "stored").alias("start"))
    msgs = read_messages(spark, root, [ACCESS_TABLE], topics=topics, columns=[])
    if starts.isEmpty():
        starts = msgs.select(*off.PARTITION_KEY, F.lit(0).cast("long").alias("start")).distinct()
    read = off.read_from(msgs, starts).groupBy(*off.PARTITION_KEY).agg(
        F.count("*").alias("messages"), (F.max("offset") + 1).alias("_next")
    )
    counts = starts.join(read, off.PARTITION_KEY, "left").select(
        *off.PARTITION_KEY,
        "start",
        F.coalesce(F.col("messages"), F.lit(0).cast("long")).alias("messages"),
        F.coalesce(F.col("_next"), F.col("start")).alias("next_offset"),
    )
    write_batch(counts, f"{run}/runs", number)
    report = read_batches(spark, f"{run}/runs", like=counts.limit(0)).where(F.col("batch_id") == number).drop("batch_id")
    positions.commit(report.withColumn("offset", F.col("next_offset")), group, number)
    return report
