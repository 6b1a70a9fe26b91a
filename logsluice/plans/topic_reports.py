"""Reports on the captured topics: bounds, gaps, repeats, lateness, load and batching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.operators import offsets as off
from logsluice.operators import traffic
from logsluice.plans.common import ACCESS_TABLE, ACCESS_TOPICS, all_messages
from logsluice.sources.tables import read_messages, read_table

UTC = dt.timezone.utc
# Cut-off of the offsets-before-time report.
OFFSETS_BEFORE = dt.datetime(2026, 3, 5, tzinfo=UTC)
# Offsets per partition per batch when a backlog is drained: 100 messages/s for 4 s.
BATCH_OFFSET_CAP = 400

ALL_MESSAGES_SQL = """
SELECT DISTINCT * FROM access_messages UNION ALL SELECT DISTINCT * FROM word_messages
UNION ALL SELECT DISTINCT * FROM order_messages
"""

PARTITION_BOUNDS_SQL = f"""
WITH m AS ({ALL_MESSAGES_SQL})
SELECT "topic", "partition", min("offset") AS earliest, max("offset") + 1 AS latest, count(*) AS messages
FROM m GROUP BY ALL
"""

OFFSET_GAP_REPORT_SQL = f"""
WITH m AS ({ALL_MESSAGES_SQL})
SELECT "topic", "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing
FROM m GROUP BY ALL
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH m AS (SELECT "topic", "partition", "offset" FROM access_messages UNION ALL
           SELECT "topic", "partition", "offset" FROM word_messages UNION ALL
           SELECT "topic", "partition", "offset" FROM order_messages),
c AS (SELECT "topic", "partition", "offset", count(*) AS copies FROM m GROUP BY ALL)
SELECT "topic", "partition", sum(copies)::BIGINT AS rows, count(*) AS messages,
       (sum(copies) - count(*))::BIGINT AS repeated_rows, max(copies) AS max_copies
FROM c GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH m AS ({ALL_MESSAGES_SQL}),
p AS (SELECT "topic", "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts,
             max("timestamp" AT TIME ZONE 'UTC') OVER (PARTITION BY "topic", "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m)
SELECT "topic", "partition", "offset", ts AS "timestamp",
       (epoch_us(prior_max) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM p WHERE (epoch_us(prior_max) - epoch_us(ts)) / 1e6 > 60
"""

PARTITION_LOAD_SQL = f"""
WITH m AS ({ALL_MESSAGES_SQL}),
t AS (SELECT "topic", "partition", count(*) AS messages, count("key") AS keyed FROM m GROUP BY ALL),
k AS (SELECT "topic", "partition", "key", count(*) AS n FROM m WHERE "key" IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "topic", "partition" ORDER BY n DESC, encode("key")) AS rn FROM k)
SELECT t."topic", t."partition", t.messages,
       t.messages / sum(t.messages) OVER (PARTITION BY t."topic") AS share,
       t.keyed / t.messages AS keyed_share,
       r."key" AS top_key, coalesce(r.n / t.messages, 0.0) AS top_key_share
FROM t LEFT JOIN r ON t."topic" = r."topic" AND t."partition" = r."partition" AND r.rn = 1
"""

OFFSETS_BEFORE_TIME_SQL = """
WITH m AS (SELECT DISTINCT "topic", "partition", "offset" FROM access_messages
           WHERE "topic" IN ('weblog', 'weblog_edge') AND "timestamp" < TIMESTAMPTZ '2026-03-05 00:00:00+00'),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "topic", "partition" ORDER BY "offset" DESC) AS INT) AS rank FROM m)
SELECT "topic", "partition", rank, "offset" FROM r WHERE rank <= 1
"""

RATE_LIMITED_BATCH_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset" FROM access_messages WHERE "topic" = 'weblog'),
b AS (SELECT *, CAST(floor(("offset" - min("offset") OVER (PARTITION BY "partition")) / 400) AS BIGINT) AS batch_id FROM m)
SELECT batch_id, count(*) AS messages FROM b GROUP BY ALL
"""

TOPIC_PARTITIONS_SQL = """
WITH n AS (SELECT "topic", max(captured_at) AS captured_at FROM topic_bounds GROUP BY ALL)
SELECT b."topic", CAST(count(DISTINCT b."partition") AS INT) AS partitions,
       list_sort(list(DISTINCT b."partition")) AS partition_list
FROM topic_bounds b JOIN n ON b."topic" = n."topic" AND b.captured_at = n.captured_at GROUP BY ALL
"""


def partition_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Oldest and next-to-write offset of every topic partition seen in the captured messages."""
    msgs = all_messages(spark, root, columns=[])
    return off.bounds_from_messages(msgs)


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing offsets between the first and last captured message of each partition."""
    return traffic.offset_gaps(all_messages(spark, root, columns=[]))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once per partition."""
    return traffic.duplicate_deliveries(all_messages(spark, root, distinct=False, columns=[]))


def late_arrival_report(spark: SparkSession, root: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Messages produced well behind earlier-offset messages of the same partition."""
    return traffic.late_arrivals(all_messages(spark, root, distinct=False, columns=["timestamp"]), threshold_seconds)


def partition_load(spark: SparkSession, root: str) -> DataFrame:
    """Spread of messages and keys over partitions: hot partitions and hot keys."""
    return traffic.partition_load(all_messages(spark, root, columns=["key"]))


def offsets_before_time(
    spark: SparkSession, root: str, before: dt.datetime = OFFSETS_BEFORE, n: int = 1
) -> DataFrame:
    """Per partition, the n newest offsets of messages produced before a time."""
    msgs = read_messages(spark, root, [ACCESS_TABLE], topics=ACCESS_TOPICS, columns=["timestamp"])
    return off.offsets_before(msgs, before, n)


def rate_limited_batch_counts(spark: SparkSession, root: str, cap: int = BATCH_OFFSET_CAP) -> DataFrame:
    """Messages per batch when the weblog backlog is drained at most ``cap`` offsets per partition per batch."""
    msgs = read_messages(spark, root, [ACCESS_TABLE], topics=["weblog"], columns=[])
    return off.rate_limited_batches(msgs, cap).groupBy("batch_id").agg(F.count("*").alias("messages"))


def topic_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Each topic's partitions as the broker last reported them."""
    return off.topic_partitions(read_table(spark, root, "topic_bounds"))
