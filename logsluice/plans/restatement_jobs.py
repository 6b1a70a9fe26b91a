"""Hourly traffic that is published day by day and restated when late lines arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.functions.time import utc_day, utc_day_text, utc_hour
from logsluice.operators import offsets as off
from logsluice.operators.access_log import valid_access_log
from logsluice.operators.keyed import BATCH_COLUMN, newest_per_key, read_batches, write_batch
from logsluice.plans.common import ACCESS_TABLE, ACCESS_TOPICS
from logsluice.plans.group_jobs import EPOCH
from logsluice.sources.tables import MESSAGE_KEY, distinct_messages, read_messages, read_table
from logsluice.streaming.positions import GroupPositions

TRAFFIC_GROUP = "house-traffic"
SOURCES = "houseid string, hour timestamp, srcip string, lines long, dayid string"
TRAFFIC = "houseid string, hour timestamp, lines_before long, lines_after long, sources long"

HOUSE_TRAFFIC_RESTATEMENT_SQL = """
WITH b AS (
    SELECT CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS day, "topic", "partition", arg_max(latest, captured_at) AS latest
    FROM topic_bounds WHERE "topic" IN ('weblog', 'weblog_edge') GROUP BY ALL
), m AS (
    SELECT DISTINCT "topic", "partition", "offset", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour,
           string_split(replace(value, '<<<!>>>', ''), ',') AS parts
    FROM access_messages WHERE value IS NOT NULL
), l AS (
    SELECT min(b.day) AS day, m."topic", m."partition", m."offset", any_value(hour) AS hour,
           any_value(parts[2]) AS houseid, any_value(parts[4]) AS srcip
    FROM m JOIN b ON m."topic" = b."topic" AND m."partition" = b."partition" AND b.latest > m."offset"
    WHERE len(parts) >= 14 GROUP BY m."topic", m."partition", m."offset"
), s AS (
    SELECT day, houseid, hour, srcip, count(*) AS lines,
           row_number() OVER (PARTITION BY houseid, hour, srcip ORDER BY day) = 1 AS is_new
    FROM l GROUP BY day, houseid, hour, srcip
), h AS (
    SELECT day, houseid, hour, sum(lines) AS lines, count(*) FILTER (WHERE is_new) AS added FROM s GROUP BY ALL
), r AS (
    SELECT *, sum(lines) OVER w AS lines_after, sum(added) OVER w AS sources FROM h
    WINDOW w AS (PARTITION BY houseid, hour ORDER BY day)
)
SELECT day, houseid, hour, CAST(lines_after - lines AS BIGINT) AS lines_before, CAST(lines_after AS BIGINT) AS lines_after,
       CAST(sources AS BIGINT) AS sources
FROM r
"""


def restate_day(
    spark: SparkSession, root: str, day: dt.date, target: str, group: str = TRAFFIC_GROUP, topics: list[str] = ACCESS_TOPICS
) -> None:
    """Load what came to the topics by the last bounds of ``day``, and publish the hours that this changes.

    ``target``/sources keeps, per load, the lines of each house, hour and source address.
    From it the changed hours are counted anew, reading only the days they fall on.
    A load that is repeated after a stop replaces its own rows.
    """
    run = (day - EPOCH).days
    positions = GroupPositions(spark, f"{target}/positions")
    captured = read_table(spark, root, "topic_bounds").where(
        F.col("topic").isin(topics) & (utc_day(F.col("captured_at")) == F.lit(day))
    )
    start = F.coalesce("stored", F.lit(0))
    ranges = off.newest_bounds(captured).join(positions.before(group, run), off.PARTITION_KEY, "left").select(
        *off.PARTITION_KEY, start.alias("start"), F.greatest("latest", start).alias("until")
    )
    messages = read_messages(spark, root, [ACCESS_TABLE], topics=topics, distinct=False, columns=["timestamp", "value"])
    # One range per topic partition, so it is broadcast.
    unread = messages.join(F.broadcast(ranges), off.PARTITION_KEY).where(
        (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("until"))
    )
    lines = distinct_messages(valid_access_log(unread, ["houseid", "srcip"], [*MESSAGE_KEY, "timestamp"]))
    counts = lines.groupBy("houseid", utc_hour(F.col("timestamp")).alias("hour"), "srcip").agg(F.count("*").alias("lines"))
    write_batch(counts.withColumn("dayid", utc_day_text(F.col("hour"))), f"{target}/sources", run, ["dayid"])

    loads = read_batches(spark, f"{target}/sources", like=spark.createDataFrame([], SOURCES)).where(F.col(BATCH_COLUMN) <= run)
    added = F.col(BATCH_COLUMN) == run
    days = [row["dayid"] for row in loads.where(added).select("dayid").distinct().collect()]
    changed = loads.where(F.col("dayid").isin(days)).groupBy("houseid", "hour").agg(
        F.sum(F.when(added, 0).otherwise(F.col("lines"))).alias("lines_before"),
        F.sum("lines").alias("lines_after"),
        F.count_distinct("srcip").alias("sources"),
    )
    write_batch(changed.where("lines_after > lines_before"), f"{target}/traffic", run)
    positions.commit(ranges.select(*off.PARTITION_KEY, F.col("until").alias("offset")), group, run)


def published_traffic(spark: SparkSession, target: str) -> DataFrame:
    """(houseid, hour, lines, sources) as last published."""
    versions = read_batches(spark, f"{target}/traffic", like=spark.createDataFrame([], TRAFFIC))
    return newest_per_key(versions, ["houseid", "hour"], [BATCH_COLUMN]).select(
        "houseid", "hour", F.col("lines_after").alias("lines"), "sources"
    )


def house_traffic_restatement(
    spark: SparkSession, root: str, group: str = TRAFFIC_GROUP, topics: list[str] = ACCESS_TOPICS, target: str | None = None
) -> DataFrame:
    """Publish hourly traffic per house in one load per day with bounds, restating hours that late lines change.

    Returns one row per load and changed hour of a house: the lines published before
    and after the load, and the distinct source addresses.
    """
    target = target or new_run_dir(spark, "house_traffic_restatement")
    captured = read_table(spark, root, "topic_bounds").where(F.col("topic").isin(topics))
    for row in captured.select(utc_day(F.col("captured_at")).alias("day")).distinct().orderBy("day").collect():
        restate_day(spark, root, row["day"], target, group, topics)
    versions = read_batches(spark, f"{target}/traffic", like=spark.createDataFrame([], TRAFFIC))
    day = F.date_from_unix_date(F.col(BATCH_COLUMN).cast("int")).alias("day")
    return versions.select(day, "houseid", "hour", "lines_before", "lines_after", "sources")
