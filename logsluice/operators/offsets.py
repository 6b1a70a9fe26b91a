"""Consumer offsets and broker bounds as DataFrame operators.

Offset bookkeeping works over all groups, topics and partitions at once. The
tables involved (commits, bounds captures, per-partition positions) grow with
the number of partitions and batches, never with the number of messages, so
the joins against them are small; message-sized inputs are only ever filtered,
aggregated with map-side partial aggregation, or shuffled on spread keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION_KEY = ["topic", "partition"]
COMMIT_KEY = ["group_id", "topic", "partition"]


def newest_commits(offsets: DataFrame) -> DataFrame:
    """The stored position of every (group, topic, partition).

    The newest commit by ``batch_time`` wins even when its offset is lower than
    an earlier one; among commits sharing that time the highest offset wins.
    """
    order = F.struct("batch_time", "offset")
    return offsets.groupBy(*COMMIT_KEY).agg(
        F.max_by("offset", order).alias("offset"),
        F.max("batch_time").alias("batch_time"),
    )


def group_positions(offsets: DataFrame, group: str, topics: list[str] | None = None) -> DataFrame:
    """Stored positions of one group (case-sensitive): topic, partition, stored."""
    df = offsets.where(F.col("group_id") == F.lit(group))
    if topics is not None:
        df = df.where(F.col("topic").isin(topics))
    return newest_commits(df).select(*PARTITION_KEY, F.col("offset").alias("stored"))


def newest_bounds(bounds: DataFrame, per: str = "partition") -> DataFrame:
    """Latest known bounds: per partition its newest capture, or per topic the rows of its newest capture."""
    if per == "partition":
        order = F.col("captured_at")
        return bounds.groupBy(*PARTITION_KEY).agg(
            F.max_by("earliest", order).alias("earliest"),
            F.max_by("latest", order).alias("latest"),
            F.max("captured_at").alias("captured_at"),
        )
    if per == "topic":
        newest = bounds.groupBy("topic").agg(F.max("captured_at").alias("captured_at"))
        # One row per topic: bounded by the number of topics.
        return bounds.join(F.broadcast(newest), ["topic", "captured_at"]).select(
            *PARTITION_KEY, "earliest", "latest", "captured_at"
        )
    raise ValueError(f"per must be 'partition' or 'topic', not {per!r}")


def bounds_as_of(bounds: DataFrame, as_of: dt.datetime | Column, per: str = "topic") -> DataFrame:
    """Bounds from the newest capture at or before ``as_of``."""
    cut = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return newest_bounds(bounds.where(F.col("captured_at") <= cut), per=per)


def bounds_from_messages(messages: DataFrame) -> DataFrame:
    """Bounds seen in captured messages: lowest offset, highest plus one, distinct offsets.

    ``messages`` must already hold one row per message.
    """
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("latest"),
        F.count("*").alias("messages"),
    )


def reset_default(policy: str | None) -> Column | None:
    """Start column for a partition without a stored offset: earliest, latest, or None for no rows."""
    p = (policy or "smallest").lower()
    if p == "smallest":
        return F.col("earliest")
    if p == "largest":
        return F.col("latest")
    return None


def repair_offsets(bounds: DataFrame, positions: DataFrame, policy: str | None = "smallest") -> DataFrame:
    """Start offset of every existing partition for one group.

    ``bounds`` holds one row per existing partition (topic, partition, earliest,
    latest); ``positions`` the group's stored offsets (topic, partition,
    stored). The start is the stored offset, or the reset policy's default, clamped
    into [earliest, latest]. A group with no stored offset at all starts every
    partition at earliest. Stored partitions missing from the bounds give no row;
    a policy other than smallest or largest gives no rows at all.
    """
    default = reset_default(policy)
    out = bounds.select(*PARTITION_KEY, "earliest", "latest").join(positions, PARTITION_KEY, "left")
    if default is None:
        return out.where(F.lit(False)).withColumn("start", F.col("earliest"))
    # Whether the group stored anything at all: an EXISTS subquery, evaluated once.
    fallback = F.when(positions.exists(), default).otherwise(F.col("earliest"))
    start = F.least(F.greatest(F.coalesce(F.col("stored"), fallback), F.col("earliest")), F.col("latest"))
    return out.withColumn("start", start)


def clamp_skips(repaired: DataFrame) -> DataFrame:
    """How many offsets the clamp skips per partition (stored below the oldest retained offset)."""
    return repaired.select(
        *PARTITION_KEY,
        F.greatest(F.col("start") - F.coalesce(F.col("stored"), F.col("start")), F.lit(0)).alias("skipped"),
    )


def start_positions(
    offsets: DataFrame,
    bounds: DataFrame,
    group: str,
    topics: list[str],
    policy: str | None = "smallest",
    per: str = "partition",
) -> DataFrame:
    """Repaired start offsets of a group over the newest bounds of its topics."""
    latest = newest_bounds(bounds.where(F.col("topic").isin(topics)), per=per)
    return repair_offsets(latest, group_positions(offsets, group, topics), policy)


def read_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after each partition's start; partitions without a start are not read.

    ``starts`` has one row per topic partition (bounded by the partition count
    of the topics), so it is broadcast and the message side is never shuffled.
    """
    s = starts.select(*PARTITION_KEY, F.col("start").alias("_start"))
    return messages.join(F.broadcast(s), PARTITION_KEY).where(F.col("offset") >= F.col("_start")).drop("_start")


def consumer_lag(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Lag of every group on every current partition of each topic it reads."""
    latest = newest_bounds(bounds)
    commits = newest_commits(offsets).select(*COMMIT_KEY, F.col("offset").alias("committed"))
    groups = offsets.select("group_id", "topic").distinct()
    rows = groups.join(latest, "topic").join(commits, COMMIT_KEY, "left")
    lag = F.coalesce(F.col("latest") - F.col("committed"), F.col("latest") - F.col("earliest"))
    return rows.select(*COMMIT_KEY, "committed", "latest", lag.alias("lag"))


def lag_history(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Lag of every group on every partition of its topics at each bounds capture.

    At a capture, the committed position is the group's newest commit at or
    before the capture time (highest offset on ties). Captures and commits of
    one (group, topic, partition) form a single timeline, commits sorting
    before captures at equal time; each capture takes the last commit seen, so
    the as-of pairing is one ordered pass with no pairs formed.
    """
    groups = offsets.select("group_id", "topic").distinct()
    caps = groups.join(bounds.select(*PARTITION_KEY, "earliest", "latest", "captured_at"), "topic").select(
        *COMMIT_KEY,
        F.col("captured_at").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("offset"),
        "earliest",
        "latest",
    )
    commits = offsets.select(
        *COMMIT_KEY,
        F.col("batch_time").alias("_t"),
        F.lit(0).alias("_kind"),
        "offset",
        F.lit(None).cast("long").alias("earliest"),
        F.lit(None).cast("long").alias("latest"),
    )
    w = Window.partitionBy(*COMMIT_KEY).orderBy("_t", "_kind", "offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    paired = (
        commits.unionByName(caps)
        .withColumn("committed", F.last("offset", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
    )
    lag = F.coalesce(F.col("latest") - F.col("committed"), F.col("latest") - F.col("earliest"))
    return paired.select(*COMMIT_KEY, F.col("_t").alias("captured_at"), "committed", "latest", lag.alias("lag"))


def commit_regressions(offsets: DataFrame) -> DataFrame:
    """Commits whose offset is lower than the commit just before them (by batch_time, offset)."""
    commits = offsets.select(*COMMIT_KEY, "batch_time", "offset").distinct()
    w = Window.partitionBy(*COMMIT_KEY).orderBy("batch_time", "offset")
    return (
        commits.withColumn("previous_offset", F.lag("offset").over(w))
        .where(F.col("offset") < F.col("previous_offset"))
        .select(*COMMIT_KEY, "batch_time", "offset", "previous_offset")
    )


def out_of_range_commits(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Commits outside the retained range of the newest capture at or before their batch time.

    An as-of join done as one ordered pass: captures and commits of a partition
    form one timeline, captures sorting before commits at equal time, and each
    commit takes the last capture seen before it. No pair of rows is formed.
    """
    commits = offsets.select(*COMMIT_KEY, "batch_time", "offset").distinct()
    caps = bounds.select(
        F.lit(None).cast("string").alias("group_id"),
        *PARTITION_KEY,
        F.col("captured_at").alias("batch_time"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(0).alias("_kind"),
        "earliest",
        "latest",
    )
    timeline = commits.select(
        *COMMIT_KEY,
        "batch_time",
        "offset",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("earliest"),
        F.lit(None).cast("long").alias("latest"),
    ).unionByName(caps)
    w = Window.partitionBy(*PARTITION_KEY).orderBy("batch_time", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asof = timeline.select(
        *COMMIT_KEY,
        "batch_time",
        "offset",
        "_kind",
        F.last("earliest", ignorenulls=True).over(w).alias("earliest"),
        F.last("latest", ignorenulls=True).over(w).alias("latest"),
    ).where(F.col("_kind") == 1)
    reason = (
        F.when(F.col("earliest").isNull(), F.lit("no_bounds"))
        .when(F.col("offset") < F.col("earliest"), F.lit("below_earliest"))
        .when(F.col("offset") > F.col("latest"), F.lit("above_latest"))
    )
    return (
        asof.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*COMMIT_KEY, "batch_time", "offset", "earliest", "latest", "reason")
    )


def offsets_before(messages: DataFrame, before: dt.datetime | Column, n: int = 1) -> DataFrame:
    """The ``n`` highest offsets per partition among messages produced strictly before a time.

    The rank filter lets Spark keep only ``n`` rows per partition in each task
    before the shuffle (window group limit), so a hot partition costs no sort of
    all its rows.
    """
    cut = before if isinstance(before, Column) else F.lit(before)
    w = Window.partitionBy(*PARTITION_KEY).orderBy(F.col("offset").desc())
    return (
        messages.where(F.col("timestamp") < cut)
        .select(*PARTITION_KEY, "offset")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*PARTITION_KEY, "rank", "offset")
    )


def offset_history_retained(offsets: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """History rows with ``batch_time`` later than ``as_of`` minus the retention."""
    return offsets.where(F.col("batch_time") > F.lit(as_of - dt.timedelta(days=days)))


def snapshot_starts(
    offsets: DataFrame,
    bounds: DataFrame,
    group: str,
    topic: str,
    as_of: dt.datetime,
    days: int = 30,
) -> DataFrame:
    """Start of each current partition from the group's newest offset snapshot within retention.

    The snapshot is the set of commits at the newest ``batch_time`` in
    (as_of - days, as_of]; its highest offset per partition counts. Partitions
    missing from the snapshot (new ones, or no snapshot at all) start at 0.
    """
    history = offset_history_retained(
        offsets.where((F.col("group_id") == group) & (F.col("topic") == topic) & (F.col("batch_time") <= F.lit(as_of))),
        as_of,
        days,
    )
    newest = history.agg(F.max("batch_time").alias("batch_time"))
    snapshot = history.join(F.broadcast(newest), "batch_time").groupBy(*PARTITION_KEY).agg(
        F.max("offset").alias("snap")
    )
    current = bounds_as_of(bounds.where(F.col("topic") == topic), as_of, per="topic").select(*PARTITION_KEY)
    return current.join(snapshot, PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.coalesce(F.col("snap"), F.lit(0).cast("long")).alias("start")
    )


def topic_partitions(bounds: DataFrame) -> DataFrame:
    """Each topic's partitions in its newest capture: count and ascending list."""
    newest = newest_bounds(bounds, per="topic")
    return newest.groupBy("topic").agg(
        F.count_distinct("partition").cast("int").alias("partitions"),
        F.sort_array(F.collect_set("partition")).alias("partition_list"),
    )


def rate_limited_batches(messages: DataFrame, cap: int) -> DataFrame:
    """Batch id of each message when a backlog is drained at most ``cap`` offsets per partition per batch.

    Batch k takes offsets [start + cap*k, start + cap*(k+1)) of every partition,
    start being the partition's lowest offset; gaps count against the cap.
    """
    # One row per topic partition: bounded by the partition count, so broadcast.
    starts = messages.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_start"))
    batch = F.floor((F.col("offset") - F.col("_start")) / F.lit(cap)).cast("long")
    return messages.join(F.broadcast(starts), PARTITION_KEY).withColumn("batch_id", batch).drop("_start")
