"""Access-log traffic reports over valid lines.

Aggregates group on the report keys with map-side partial aggregation, so a hot
house or source address is reduced inside each task before any shuffle. Rank
filters (top-k) use a per-group row limit that Spark applies before the
shuffle as well. Per-key ordered passes (sessions, late arrivals) are split
into bounded pieces first and stitched afterwards, so no single key's rows
have to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsluice.functions.text import url_host
from logsluice.functions.time import utc_hour

PARTITION_KEY = ["topic", "partition"]


def hour_of(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return utc_hour(ts)


def parse_failures(parsed: DataFrame) -> DataFrame:
    """Messages, invalid lines and their share per (topic, partition, hour)."""
    return (
        parsed.groupBy(*PARTITION_KEY, hour_of(F.col("timestamp")).alias("hour"))
        .agg(
            F.count("*").alias("messages"),
            F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
        )
        .withColumn("invalid_share", F.col("invalid") / F.col("messages"))
    )


def house_hourly(valid: DataFrame) -> DataFrame:
    """Lines, distinct sources and distinct destinations per (houseid, hour)."""
    return valid.groupBy("houseid", hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count("*").alias("lines"),
        F.count_distinct("srcip").alias("sources"),
        F.count_distinct("destip").alias("destinations"),
    )


def top_k_per_group(counts: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by the order itself)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_urls_per_house(valid: DataFrame, k: int = 10) -> DataFrame:
    """Each house's ``k`` most requested urls, ties by url in byte order."""
    counts = valid.groupBy("houseid", "url").agg(F.count("*").alias("lines"))
    ranked = top_k_per_group(counts, ["houseid"], [F.col("lines").desc(), F.col("url").asc()], k)
    return ranked.select("houseid", "rank", "url", "lines")


def top_talkers(valid: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` source addresses with the most lines, with how many houses they were seen with."""
    counts = valid.groupBy("srcip").agg(
        F.count("*").alias("lines"), F.count_distinct("houseid").alias("houses")
    )
    # Global top-k: each task keeps its best k, then one merge of at most k rows per task.
    top = counts.orderBy(F.col("lines").desc(), F.col("srcip").asc()).limit(k)
    w = Window.orderBy(F.col("lines").desc(), F.col("srcip").asc())
    return top.select(F.row_number().over(w).alias("rank"), "srcip", "lines", "houses")


def lines_and_houses(valid: DataFrame, key: Column, name: str) -> DataFrame:
    """Lines and distinct houses per value of ``key``."""
    return valid.groupBy(key.alias(name)).agg(
        F.count("*").alias("lines"), F.count_distinct("houseid").alias("houses")
    )


def dest_port_counts(valid: DataFrame) -> DataFrame:
    """Lines and houses per destination port text."""
    return lines_and_houses(valid, F.col("destport"), "destport")


def url_host_counts(valid: DataFrame) -> DataFrame:
    """Lines and houses per url host name (null host for urls without a scheme)."""
    return lines_and_houses(valid, url_host(F.col("url")), "host")


def sessions(events: DataFrame, key: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each ``key``: a new one starts after more than ``gap_seconds`` of silence.

    Time is cut into pieces as long as the gap. No session can end inside one, so
    a piece of a key is its first and last event and its count, which every task
    sums up before the shuffle. Only these rows are put in order, and their number
    grows with the time span, not with the lines of a busy key.
    """
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    piece = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(gap_seconds * 1_000_000))
    pieces = events.groupBy(key, piece.alias("_piece")).agg(
        F.min("timestamp").alias("_start"), F.max("timestamp").alias("_end"), F.count("*").alias("_lines")
    )
    in_order = Window.partitionBy(key).orderBy("_piece")
    before = F.lag("_end").over(in_order)
    starts = F.when(before.isNull() | (F.col("_start") > before + gap), 1).otherwise(0)
    numbered = pieces.withColumn("_new", starts).withColumn("_sid", F.sum("_new").over(in_order))
    return numbered.groupBy(key, "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_lines").alias("lines"),
    ).drop("_sid")


def approx_distinct_sources(valid: DataFrame, log_registers: int = 14) -> DataFrame:
    """Distinct source addresses per house, estimated by a HyperLogLog sketch.

    Every task merges its lines into a sketch of at most ``2 ** log_registers``
    registers per house, so the cost does not grow with a house's traffic. Sketches
    of few addresses hold them as they are; large counts are off by about 1%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("srcip"), log_registers))
    return valid.groupBy("houseid").agg(estimate.cast("double").alias("approx_sources"))


def url_heavy_hitters(valid: DataFrame, phi: float = 0.001) -> DataFrame:
    """Urls with at least ``phi`` of all valid lines.

    Counts are partial-aggregated per task before the shuffle on url, so the
    shuffle carries one row per distinct url per task; the reported counts are
    exact, which meets any error bound.
    """
    counts = valid.groupBy("url").agg(F.count("*").alias("_lines"))
    # The number of valid lines, as a scalar subquery evaluated once.
    total = valid.agg(F.count("*")).scalar()
    return counts.where(F.col("_lines") >= F.lit(phi) * total).select(
        "url", F.col("_lines").cast("double").alias("approx_lines")
    )


def size_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of message size (code points) per topic.

    ``messages`` carries ``size`` (null for a null value, which is left out)
    or ``value`` to measure.
    """
    if "size" not in messages.columns:
        messages = messages.withColumn("size", F.char_length("value"))
    sized = messages.where(F.col("size").isNotNull()).select("topic", "size")
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sized.groupBy("topic").agg(q.alias("_q")).select(
        "topic",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def hourly_anomalies(valid: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Each house's hourly lines scored against its own normal level, silent hours included.

    A house's hours run from its first to its last hour with traffic; hours
    without lines count as 0. Its normal level is the median of those hourly
    counts and its spread the median absolute deviation (scaled by 1.4826 to
    match a standard deviation), both robust to the anomalies themselves. Where
    most hours are equal that deviation is 0, and the spread that random arrivals
    would have takes its place: the root of the normal level, at least 1. An hour
    is flagged when its robust z-score exceeds ``threshold``. Hours per house are
    bounded by the time span, not by traffic, so every step after the first
    aggregate is small.
    """
    hourly = valid.groupBy("houseid", hour_of(F.col("timestamp")).alias("hour")).agg(F.count("*").alias("lines"))
    span = hourly.groupBy("houseid").agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
    hours = span.select(
        "houseid", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    filled = hours.join(hourly, ["houseid", "hour"], "left").fillna(0, ["lines"])
    # Exact medians over a house's hours: a house holds at most the hours of the span.
    house = Window.partitionBy("houseid")
    centered = filled.withColumn("median_lines", F.median("lines").over(house))
    spread = centered.withColumn(
        "mad_lines", F.median(F.abs(F.col("lines") - F.col("median_lines"))).over(house) * F.lit(1.4826)
    )
    expected = F.greatest(F.sqrt("median_lines"), F.lit(1.0))
    z = (F.col("lines") - F.col("median_lines")) / F.when(F.col("mad_lines") > 0, F.col("mad_lines")).otherwise(expected)
    return (
        spread.withColumn("robust_z", z.cast("double"))
        .withColumn("is_anomaly", F.abs(F.col("robust_z")) > threshold)
        .select("houseid", "hour", "lines", "median_lines", "mad_lines", "robust_z", "is_anomaly")
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Rows, distinct messages, repeated rows and the most copies of one message per partition."""
    per_message = messages.groupBy(*PARTITION_KEY, "offset").agg(F.count("*").alias("_copies"))
    return per_message.groupBy(*PARTITION_KEY).agg(
        F.sum("_copies").alias("rows"),
        F.count("*").alias("messages"),
        (F.sum("_copies") - F.count("*")).alias("repeated_rows"),
        F.max("_copies").alias("max_copies"),
    )


def offset_gaps(distinct: DataFrame) -> DataFrame:
    """First and last offset, distinct messages and missing offsets per partition."""
    return (
        distinct.groupBy(*PARTITION_KEY)
        .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("messages"))
        .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))
    )


def late_arrivals(messages: DataFrame, threshold_seconds: float = 60.0, block: int = 1 << 16) -> DataFrame:
    """Messages produced more than ``threshold_seconds`` before an earlier-offset message of their partition.

    prior_max, the greatest timestamp at a lower offset, is a running maximum
    computed in two levels: within blocks of ``block`` offsets (bounded window
    partitions), and across blocks from one row per block. Repeated deliveries
    need no shuffle of their own: copies carry the same offset and timestamp,
    the running maximum only looks at strictly lower offsets, and block maxima
    are insensitive to copies; only the (small) result is deduplicated.
    """
    m = messages.select(*PARTITION_KEY, "offset", "timestamp").withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block))
    )
    per_block = m.groupBy(*PARTITION_KEY, "_block").agg(F.max("timestamp").alias("_bmax"))
    wb = Window.partitionBy(*PARTITION_KEY).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = per_block.select(*PARTITION_KEY, "_block", F.max("_bmax").over(wb).alias("_prior_blocks"))
    wi = Window.partitionBy(*PARTITION_KEY, "_block").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_prior_in"), F.col("_prior_blocks"))
    delay = prior.cast("double") - F.col("timestamp").cast("double")
    return (
        m.withColumn("_prior_in", F.max("timestamp").over(wi))
        .join(before_block, [*PARTITION_KEY, "_block"])
        .withColumn("delay_seconds", delay)
        .where(F.col("delay_seconds") > threshold_seconds)
        .select(*PARTITION_KEY, "offset", "timestamp", "delay_seconds")
        .distinct()
    )


def partition_load(distinct: DataFrame) -> DataFrame:
    """Messages, topic share, keyed share and the hottest key per partition.

    One aggregate per (partition, key), null key included, feeds every
    figure; it is partial-aggregated per task, so a key holding a third of all
    rows is reduced before the shuffle. The per-partition roll-up is small.
    """
    per_key = distinct.groupBy(*PARTITION_KEY, "key").agg(F.count("*").alias("_n"))
    keyed = F.col("key").isNotNull()
    per_partition = per_key.groupBy(*PARTITION_KEY).agg(
        F.sum("_n").alias("messages"),
        F.sum(F.when(keyed, F.col("_n")).otherwise(0)).alias("_keyed"),
        F.min_by("key", F.when(keyed, F.struct((-F.col("_n")).alias("n"), F.col("key").alias("k")))).alias("top_key"),
        F.max(F.when(keyed, F.col("_n"))).alias("_top_n"),
    )
    topic_w = Window.partitionBy("topic")
    return per_partition.select(
        *PARTITION_KEY,
        "messages",
        (F.col("messages") / F.sum("messages").over(topic_w)).alias("share"),
        (F.col("_keyed") / F.col("messages")).alias("keyed_share"),
        "top_key",
        F.coalesce(F.col("_top_n") / F.col("messages"), F.lit(0.0)).alias("top_key_share"),
    )


def gather_micros(text: Column) -> Column:
    """A gather time as epoch microseconds: a UTC date and time with dashes or slashes, or ten digits of seconds."""
    written = text.rlike(r"^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d) \d\d:\d\d:\d\d\z")
    moment = F.concat(F.replace(text, F.lit("/"), F.lit("-")), F.lit("Z")).try_cast("timestamp")
    return F.when(written, F.unix_micros(moment)).when(text.rlike(r"^[0-9]{10}\z"), text.try_cast("long") * 1_000_000)


def gather_delays(valid: DataFrame, coarse_seconds: int = 60) -> DataFrame:
    """Delay between gathering a line and its message, per house, with exact quantiles.

    ``valid`` has houseid, gathertime and timestamp, one row per message. Equal delays
    are counted first. Running counts are then taken within pieces of ``coarse_seconds``
    and over one row per piece, so a busy house is spread over many tasks.
    """
    delay = F.unix_micros("timestamp") - gather_micros(F.col("gathertime"))
    piece = F.floor(F.col("delay") / F.lit(coarse_seconds * 1_000_000))
    counts = valid.groupBy("houseid", delay.alias("delay")).agg(F.count("*").alias("n")).withColumn("piece", piece)
    within = Window.partitionBy("houseid", "piece").orderBy("delay")
    earlier = Window.partitionBy("houseid").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = counts.where("delay IS NOT NULL").groupBy("houseid", "piece").agg(F.sum("n").alias("n")).select(
        F.col("houseid").alias("house"),
        F.col("piece").alias("at"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("houseid")).alias("timed"),
    )
    same = F.col("houseid").eqNullSafe(F.col("house")) & (F.col("piece") == F.col("at"))
    ranked = counts.withColumn("upto", F.sum("n").over(within)).join(pieces, same, "left")
    reached = 100 * (F.col("before") + F.col("upto"))
    seconds = F.col("delay") / 1_000_000

    def quantile(percent: int) -> Column:
        return F.min(F.when(reached >= percent * F.col("timed"), seconds)).alias(f"p{percent}")

    return ranked.groupBy("houseid").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.max("timed"), F.lit(0)).alias("timed"),
        F.sum(F.when(F.col("delay") < 0, F.col("n")).otherwise(0)).alias("ahead"),
        quantile(50),
        quantile(95),
        F.max(seconds).alias("max_delay"),
    )
