"""Access-log reports: parse health, traffic per house, address and url, sessions, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.operators import traffic
from logsluice.operators.access_log import quarantine_reasons, with_parts
from logsluice.plans.common import access_messages, all_messages, valid_lines
from logsluice.sources.tables import distinct_messages

# SQL over the captured tables that states what each report returns.
VALID_LINES_SQL = """
WITH m AS (SELECT DISTINCT * FROM access_messages),
p AS (SELECT *, string_split(replace(value, '<<<!>>>', ''), ',') AS parts FROM m)
SELECT "topic", "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts,
       parts[2] AS houseid, parts[3] AS gathertime, parts[4] AS srcip, parts[5] AS destip,
       parts[6] AS srcport, parts[7] AS destport, parts[14] AS url
FROM p WHERE value IS NOT NULL AND len(parts) >= 14
"""

PARSE_FAILURE_RATE_SQL = """
WITH m AS (SELECT DISTINCT * FROM access_messages)
SELECT "topic", "partition", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour,
       count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL OR len(string_split(replace(value, '<<<!>>>', ''), ',')) < 14) AS invalid,
       invalid / messages AS invalid_share
FROM m GROUP BY ALL
"""

HOUSE_HOURLY_TRAFFIC_SQL = f"""
WITH v AS ({VALID_LINES_SQL})
SELECT houseid, date_trunc('hour', ts) AS hour, count(*) AS lines,
       count(DISTINCT srcip) AS sources, count(DISTINCT destip) AS destinations
FROM v GROUP BY ALL
"""

TOP_URLS_PER_HOUSE_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
c AS (SELECT houseid, url, count(*) AS lines FROM v GROUP BY ALL),
r AS (SELECT houseid, CAST(row_number() OVER (PARTITION BY houseid ORDER BY lines DESC, encode(url)) AS INT) AS rank,
             url, lines FROM c)
SELECT * FROM r WHERE rank <= 10
"""

TOP_TALKERS_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
c AS (SELECT srcip, count(*) AS lines, count(DISTINCT houseid) AS houses FROM v GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY lines DESC, encode(srcip)) AS INT) AS rank, srcip, lines, houses FROM c)
SELECT * FROM r WHERE rank <= 100
"""

DEST_PORT_COUNTS_SQL = f"""
WITH v AS ({VALID_LINES_SQL})
SELECT destport, count(*) AS lines, count(DISTINCT houseid) AS houses FROM v GROUP BY ALL
"""

URL_HOST_COUNTS_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
h AS (SELECT houseid, CASE WHEN strpos(url, '://') > 0
        THEN lower(regexp_extract(substr(url, strpos(url, '://') + 3), '^([^/?#:]*)', 1)) END AS host FROM v)
SELECT host, count(*) AS lines, count(DISTINCT houseid) AS houses FROM h GROUP BY ALL
"""

SOURCE_IP_SESSIONS_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
g AS (SELECT srcip, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM v WINDOW w AS (PARTITION BY srcip ORDER BY ts)),
s AS (SELECT srcip, ts, sum(new) OVER (PARTITION BY srcip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT srcip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS lines FROM s GROUP BY srcip, sid
"""

# Exact quantiles (the smallest size L with at least a share q of sizes <= L); the job estimates them.
MESSAGE_SIZE_QUANTILES_SQL = """
WITH m AS (SELECT DISTINCT * FROM access_messages UNION SELECT DISTINCT * FROM word_messages
           UNION SELECT DISTINCT * FROM order_messages),
s AS (SELECT "topic", length(value) AS size,
             row_number() OVER (PARTITION BY "topic" ORDER BY length(value)) AS rn,
             count(*) OVER (PARTITION BY "topic") AS n
      FROM m WHERE value IS NOT NULL)
SELECT "topic", CAST(min(size) FILTER (WHERE rn >= ceil(0.5 * n)) AS DOUBLE) AS p50,
       CAST(min(size) FILTER (WHERE rn >= ceil(0.9 * n)) AS DOUBLE) AS p90,
       CAST(min(size) FILTER (WHERE rn >= ceil(0.99 * n)) AS DOUBLE) AS p99
FROM s GROUP BY ALL
"""

APPROX_URL_HEAVY_HITTERS_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
c AS (SELECT url, count(*) AS lines FROM v GROUP BY ALL)
SELECT url, CAST(lines AS DOUBLE) AS approx_lines FROM c WHERE lines >= 0.001 * (SELECT count(*) FROM v)
"""

ACCESS_LOG_QUARANTINE_SQL = """
WITH m AS (SELECT DISTINCT * FROM access_messages),
p AS (SELECT *, string_split(replace(value, '<<<!>>>', ''), ',') AS parts FROM m),
q AS (SELECT *, coalesce(len(parts) >= 14, false) AS valid FROM p)
SELECT "topic", "partition", "offset", valid,
       CASE WHEN valid THEN NULL WHEN value IS NULL THEN 'null_value' ELSE 'too_few_fields' END AS reason,
       CASE WHEN valid THEN parts[2] END AS houseid, CASE WHEN valid THEN parts[3] END AS gathertime,
       CASE WHEN valid THEN parts[4] END AS srcip, CASE WHEN valid THEN parts[5] END AS destip,
       CASE WHEN valid THEN parts[6] END AS srcport, CASE WHEN valid THEN parts[7] END AS destport,
       CASE WHEN valid THEN parts[14] END AS url
FROM q
"""


GATHER_DELAY_BY_HOUSE_SQL = r"""
WITH m AS (SELECT DISTINCT "topic", "partition", "offset", "timestamp", value FROM access_messages),
p AS (SELECT *, string_split(replace(value, '<<<!>>>', ''), ',') AS parts FROM m WHERE value IS NOT NULL),
v AS (SELECT parts[2] AS houseid, parts[3] AS g, epoch_us("timestamp") AS t FROM p WHERE len(parts) >= 14),
d AS (
    SELECT houseid, (t - CASE
        WHEN regexp_full_match(g, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
            THEN epoch_us(TRY_CAST(replace(g, '/', '-') AS TIMESTAMP))
        WHEN regexp_full_match(g, '[0-9]{10}') THEN CAST(g AS BIGINT) * 1000000 END) / 1e6 AS delay
    FROM v
)
SELECT houseid, count(*) AS lines, count(delay) AS timed, count(*) FILTER (WHERE delay < 0) AS ahead,
       quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.95) AS p95, max(delay) AS max_delay
FROM d GROUP BY houseid
"""


def parse_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of unparsable access-log lines per topic partition and hour."""
    # Parse before dropping repeated deliveries, so the shuffle carries a flag instead of the line.
    msgs = access_messages(spark, root, distinct=False, columns=["timestamp", "value"])
    flagged = distinct_messages(with_parts(msgs).select("topic", "partition", "offset", "timestamp", "valid"))
    return traffic.parse_failures(flagged).select(
        "topic", "partition", "hour", "messages", "invalid", "invalid_share"
    )


def house_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct source and destination addresses per house and hour."""
    return traffic.house_hourly(valid_lines(spark, root, ["houseid", "srcip", "destip"]))


def top_urls_per_house(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each house's ten most requested urls."""
    return traffic.top_urls_per_house(valid_lines(spark, root, ["houseid", "url"]), k)


def top_talkers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The source addresses that sent the most lines."""
    return traffic.top_talkers(valid_lines(spark, root, ["houseid", "srcip"]), k)


def dest_port_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and houses per destination port."""
    return traffic.dest_port_counts(valid_lines(spark, root, ["houseid", "destport"]))


def url_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and houses per url host name."""
    return traffic.url_host_counts(valid_lines(spark, root, ["houseid", "url"]))


def source_ip_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each source address separated by more than 30 minutes of silence."""
    return traffic.sessions(valid_lines(spark, root, ["srcip"]), "srcip", gap_seconds).select(
        "srcip", "session_start", "session_end", "lines"
    )


def approx_distinct_sources(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct source addresses per house (HyperLogLog sketch).

    Repeated deliveries cannot change a distinct count, so they are not dropped.
    """
    return traffic.approx_distinct_sources(valid_lines(spark, root, ["houseid", "srcip"], distinct=False))


def approx_url_heavy_hitters(spark: SparkSession, root: str, phi: float = 0.001) -> DataFrame:
    """Urls carrying at least 0.1% of valid lines."""
    return traffic.url_heavy_hitters(valid_lines(spark, root, ["url"]), phi)


def message_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile message size per topic."""
    # Sizes are taken before repeated deliveries are dropped, so the shuffle carries a number, not the text.
    sized = all_messages(spark, root, distinct=False, columns=["value"]).select(
        "topic", "partition", "offset", F.char_length("value").alias("size")
    )
    return traffic.size_quantiles(distinct_messages(sized))


def house_traffic_anomaly(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """Every hour of each house scored against the house's own normal level; outlying hours flagged.

    Robust scores (median and median absolute deviation over all hours of the
    house's active span, silent hours as 0) keep a burst from hiding itself by
    inflating the spread.
    """
    return traffic.hourly_anomalies(valid_lines(spark, root, ["houseid"]), threshold)


def access_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Parse every message; valid lines go to a parsed table, invalid ones to a quarantine with a reason.

    Returns both tables read back, one row per message.
    """
    run = new_run_dir(spark, "access_log_quarantine")
    # Parsed before repeated deliveries are dropped: copies parse to identical rows.
    parsed = distinct_messages(quarantine_reasons(access_messages(spark, root, distinct=False, columns=["value"])))
    parsed = parsed.persist()
    try:
        parsed.where(F.col("valid")).write.parquet(f"{run}/parsed")
        parsed.where(~F.col("valid")).write.parquet(f"{run}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{run}/parsed").unionByName(spark.read.parquet(f"{run}/quarantine"))


def gather_delay_by_house(spark: SparkSession, root: str) -> DataFrame:
    """How long each house's lines take from gathering to the topic, to find slow collectors and wrong clocks."""
    return traffic.gather_delays(valid_lines(spark, root, ["houseid", "gathertime"]))
