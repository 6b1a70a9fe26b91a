"""Streaming ingest of the captured topics into replay-safe stores.

Every job reads its topic as a stream, resumes from stored positions where it
has a consumer group, writes each micro-batch with a replay-safe sink, and
commits the group's until-offsets after the write. A restarted job resumes
from its checkpoint; a replayed batch rewrites its own output.

Jobs keep their output, commits and checkpoint in the folder ``target``. Called
again with the same folder, a job goes on with the files that have come since;
without one, it starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsluice.config import new_run_dir
from logsluice.functions.time import utc_day_text, utc_hour_text
from logsluice.operators import offsets as off
from logsluice.operators.access_log import (
    ENVELOPE_KEY,
    attach_batch_range,
    document_maps,
    log_documents,
    relay_lines,
    valid_access_log,
    wide_rows,
)
from logsluice.operators.keyed import merge_cells, newest_per_key, read_batches, write_batch
from logsluice.operators.pairs import strict_pairs, text_pairs
from logsluice.plans.common import ACCESS_TABLE, ACCESS_TOPICS, ORDER_TABLE
from logsluice.schemas import ACCESS_LOG_COLUMNS, ENVELOPE
from logsluice.sources.streams import message_stream
from logsluice.sources.tables import MESSAGE_KEY, distinct_messages, read_messages, read_table
from logsluice.streaming.runner import CommitLog, drain, positioned_ingest

RELAY_GROUP = "relay-main"
WIDE_GROUP = "wide-ingest"
DOC_GROUP = "doc-ingest"
ORDER_UPSERT_GROUP = "orders-upsert"
ORDER_TX_GROUP = "orders-tx"
ORDER_BATCH_GROUP = "orders-batch"
COUNT_GROUP = "batch-counts"
# Files written per dayid=/hourid= folder by one archive batch.
ARCHIVE_FILES_PER_FOLDER = 4
WIDE_CELLS = ["topic", "part", "offset", "ifParseNormal", "houseid", "gathertime", "srcip", "destip", "srcport", "desport", "url"]

# Starts of a group: per partition of the newest bounds capture, the newest
# commit (highest offset on ties), else earliest, clamped into the bounds.
GROUP_STARTS_SQL = """
WITH nb AS (SELECT "topic", max(captured_at) AS t FROM topic_bounds GROUP BY ALL),
b AS (SELECT tb."topic", tb."partition", tb.earliest, tb.latest FROM topic_bounds tb
      JOIN nb ON tb."topic" = nb."topic" AND tb.captured_at = nb.t WHERE tb."topic" IN ({topics})),
c AS (SELECT "topic", "partition", arg_max("offset", (batch_time, "offset")) AS stored FROM consumer_offsets
      WHERE group_id = '{group}' GROUP BY ALL)
SELECT b."topic", b."partition",
       least(greatest(coalesce(c.stored, b.earliest), b.earliest), b.latest) AS start
FROM b LEFT JOIN c ON b."topic" = c."topic" AND b."partition" = c."partition"
"""

ACCESS_FROM_STARTS_SQL = """
WITH s AS ({starts}),
m AS (SELECT DISTINCT a.* FROM access_messages a JOIN s ON a."topic" = s."topic" AND a."partition" = s."partition"
      WHERE a."offset" >= s.start),
p AS (SELECT *, string_split(replace(value, '<<<!>>>', ''), ',') AS parts,
             md5("topic" || '|{group}|' || CAST("partition" AS VARCHAR)) || '|' || printf('%020d', "offset") AS mid FROM m)
SELECT *, coalesce(len(parts) >= 14, false) AS valid FROM p
"""


def _access_from(group: str, topics: list[str]) -> str:
    tl = ", ".join(f"'{t}'" for t in topics)
    return ACCESS_FROM_STARTS_SQL.format(starts=GROUP_STARTS_SQL.format(topics=tl, group=group), group=group)


ACCESS_LOG_RELAY_SQL = f"""
WITH p AS ({_access_from(RELAY_GROUP, ACCESS_TOPICS)})
SELECT "topic" AS source_topic, "partition" AS source_partition, "offset" AS source_offset, mid AS key,
       parts[2] || '|' || parts[3] || '|' || parts[4] || ':' || parts[6] || '|' || parts[5] || ':' || parts[7]
       || '|' || parts[14] AS value
FROM p WHERE valid
"""

ACCESS_LOG_WIDE_INGEST_SQL = f"""
WITH p AS ({_access_from(WIDE_GROUP, ['weblog'])})
SELECT mid AS rowkey, "topic", CAST("partition" AS VARCHAR) AS part, CAST("offset" AS VARCHAR) AS "offset",
       CASE WHEN valid THEN '1' ELSE '0' END AS "ifParseNormal",
       CASE WHEN valid THEN parts[2] END AS houseid, CASE WHEN valid THEN parts[3] END AS gathertime,
       CASE WHEN valid THEN parts[4] END AS srcip, CASE WHEN valid THEN parts[5] END AS destip,
       CASE WHEN valid THEN parts[6] END AS srcport, CASE WHEN valid THEN parts[7] END AS desport,
       CASE WHEN valid THEN parts[14] END AS url
FROM p
"""

ACCESS_LOG_PAYLOAD_INGEST_SQL = """
WITH m AS (SELECT DISTINCT * FROM access_messages WHERE "topic" = 'weblog'),
p AS (SELECT *, string_split(replace(value, '<<<!>>>', ''), ',') AS parts FROM m),
q AS (SELECT *, coalesce(len(parts) >= 14, false) AS valid FROM p)
SELECT md5("topic" || '|wide-ingest|' || CAST("partition" AS VARCHAR)) || '|' || printf('%020d', "offset") AS rowkey,
       '-1' AS "topic", '-1' AS part, '-1' AS "offset", CASE WHEN valid THEN '1' ELSE '0' END AS "ifParseNormal",
       CASE WHEN valid THEN parts[2] ELSE '-1' END AS houseid, CASE WHEN valid THEN parts[3] ELSE '-1' END AS gathertime,
       CASE WHEN valid THEN parts[4] ELSE '-1' END AS srcip, CASE WHEN valid THEN parts[5] ELSE '-1' END AS destip,
       CASE WHEN valid THEN parts[6] ELSE '-1' END AS srcport, CASE WHEN valid THEN parts[7] ELSE '-1' END AS desport,
       CASE WHEN valid THEN parts[14] ELSE '-1' END AS url
FROM q
"""

ACCESS_LOG_DOC_INGEST_SQL = f"""
WITH p AS ({_access_from(DOC_GROUP, ['weblog'])}),
r AS (SELECT *, min("offset") OVER (PARTITION BY "topic", "partition") AS "from",
             max("offset") OVER (PARTITION BY "topic", "partition") + 1 - min("offset") OVER (PARTITION BY "topic", "partition") AS cnt
      FROM p)
SELECT mid AS id, "topic", "partition", "from", "offset", cnt, CAST(valid AS INTEGER) AS "ifParseNormal",
       CASE WHEN valid THEN parts[2] ELSE '-1' END AS houseid, CASE WHEN valid THEN parts[3] ELSE '-1' END AS gathertime,
       CASE WHEN valid THEN parts[4] ELSE '-1' END AS srcip, CASE WHEN valid THEN parts[5] ELSE '-1' END AS destip,
       CASE WHEN valid THEN parts[6] ELSE '-1' END AS srcport, CASE WHEN valid THEN parts[7] ELSE '-1' END AS destport,
       CASE WHEN valid THEN parts[14] ELSE '-1' END AS url
FROM r
"""

ACCESS_LOG_MAP_INGEST_SQL = f"""
WITH d AS ({ACCESS_LOG_DOC_INGEST_SQL})
SELECT id, MAP {{'id': id, 'topic': "topic", 'part': CAST("partition" AS VARCHAR), 'from': CAST("from" AS VARCHAR),
            'offset': CAST("offset" AS VARCHAR), 'cnt': CAST(cnt AS VARCHAR),
            'ifParseNormal': CAST("ifParseNormal" AS VARCHAR), 'houseid': houseid, 'gathertime': gathertime,
            'srcip': srcip, 'destip': destip, 'srcport': srcport, 'desport': destport, 'url': url}} AS doc
FROM d
"""

ACCESS_LOG_ORC_ARCHIVE_SQL = """
WITH m AS (SELECT DISTINCT * FROM access_messages WHERE "topic" IN ('weblog', 'weblog_edge')),
p AS (SELECT *, string_split(replace(value, '<<<!>>>', ''), ',') AS parts FROM m)
SELECT "topic", "partition", "offset", strftime("timestamp" AT TIME ZONE 'UTC', '%Y%m%d') AS dayid,
       strftime("timestamp" AT TIME ZONE 'UTC', '%H') AS hourid,
       parts[2] AS houseid, parts[3] AS gathertime, parts[4] AS srcip, parts[5] AS destip,
       parts[6] AS srcport, parts[7] AS destport, parts[14] AS url
FROM p WHERE value IS NOT NULL AND len(parts) >= 14
"""

ORDER_PAIRS_SQL = """
WITH c AS (SELECT "partition", arg_max("offset", (batch_time, "offset")) AS stored FROM consumer_offsets
           WHERE group_id = '{group}' AND "topic" = 'orders' GROUP BY ALL),
m AS (SELECT DISTINCT o.* FROM order_messages o LEFT JOIN c ON o."partition" = c."partition"
      WHERE o."topic" = 'orders' AND o."offset" >= coalesce(c.stored, 0)),
p AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM m WHERE value IS NOT NULL)
SELECT "topic", "partition", "offset", parts[1] AS name, TRY_CAST(parts[2] AS INTEGER) AS id FROM p
WHERE len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS INTEGER) IS NOT NULL
"""

ORDER_PAIR_TRANSACTIONAL_LOAD_SQL = ORDER_PAIRS_SQL.format(group=ORDER_TX_GROUP)

ORDER_PAIR_BATCHED_LOAD_SQL = f"""
SELECT "partition" AS tpartition, "offset", name, id FROM ({ORDER_PAIRS_SQL.format(group=ORDER_BATCH_GROUP)})
"""

ORDER_PAIR_UPSERT_SQL = f"""
WITH s AS ({GROUP_STARTS_SQL.format(topics="'orders'", group=ORDER_UPSERT_GROUP)}),
m AS (SELECT DISTINCT o.* FROM order_messages o JOIN s ON o."topic" = s."topic" AND o."partition" = s."partition"
      WHERE o."offset" >= s.start),
p AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM m WHERE value IS NOT NULL)
SELECT parts[2] AS orderid, arg_max(parts[1], ("timestamp", "partition", "offset")) AS name
FROM p WHERE len(parts) >= 2 GROUP BY parts[2]
"""

# With the whole table in one micro-batch (batch 0).
ACCESS_LOG_RELAY_BATCHES_SQL = f"""
WITH p AS ({_access_from(RELAY_GROUP, ACCESS_TOPICS)})
SELECT CAST(0 AS BIGINT) AS batch_id, "topic", "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS "read", count(*) FILTER (WHERE valid) AS published
FROM p GROUP BY ALL
"""

CHECKPOINTED_BATCH_COUNTS_SQL = """
SELECT "topic", "partition", count(*) AS messages
FROM (SELECT DISTINCT "topic", "partition", "offset" FROM access_messages WHERE "topic" = 'weblog') GROUP BY ALL
"""


def _no_messages(spark: SparkSession) -> DataFrame:
    """An empty batch of messages: writers applied to it give the shape of what they write."""
    return spark.createDataFrame([], ENVELOPE)


def _starts(spark: SparkSession, root: str, group: str, topics: list[str]) -> DataFrame:
    """Repaired start offsets of a group over the newest bounds capture of its topics."""
    return off.start_positions(
        read_table(spark, root, "consumer_offsets"), read_table(spark, root, "topic_bounds"), group, topics, per="topic"
    )


def _resumed_stream(
    spark: SparkSession, root: str, table: str, group: str, topics: list[str], max_files: int | None = None
) -> DataFrame:
    """The topics as a stream, starting each partition at the group's repaired start offset."""
    stream = message_stream(spark, root, table, topics, max_files_per_trigger=max_files)
    return off.read_from(stream, _starts(spark, root, group, topics))


def access_log_relay(
    spark: SparkSession,
    root: str,
    group: str = RELAY_GROUP,
    max_files_per_trigger: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Relay valid access-log lines as compact lines to an output topic, resuming from repaired offsets.

    The output topic is keyed by the replay-stable message id, so a consumer
    can drop a message published twice after a replay. Returns the published
    messages, one per source message.
    """
    run = _run_relay(spark, root, group, max_files_per_trigger, target)
    published = read_batches(spark, f"{run}/relay_topic", like=relay_lines(_no_messages(spark), group))
    return newest_per_key(published, ["source_topic", "source_partition", "source_offset"], ["batch_id"]).select(
        "source_topic", "source_partition", "source_offset", "key", "value"
    )


def _run_relay(
    spark: SparkSession, root: str, group: str, max_files_per_trigger: int | None, target: str | None = None
) -> str:
    """Run the relay stream; each batch publishes its lines and records per-partition figures."""
    run = target or new_run_dir(spark, "access_log_relay")
    commits = CommitLog(spark, f"{run}/commits")

    def publish(batch: DataFrame, batch_id: int) -> None:
        lines = relay_lines(batch, group).persist()
        try:
            write_batch(lines, f"{run}/relay_topic", batch_id)
            write_batch(_relay_figures(batch, lines), f"{run}/batch_figures", batch_id)
        finally:
            lines.unpersist()

    stream = _resumed_stream(spark, root, ACCESS_TABLE, group, ACCESS_TOPICS, max_files_per_trigger)
    positioned_ingest(spark, stream, group, f"{run}/checkpoint", commits, publish)
    return run


def _relay_figures(batch: DataFrame, lines: DataFrame) -> DataFrame:
    """Offset range, messages read and lines published per partition of one relay batch."""
    published = lines.groupBy(
        F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition")
    ).agg(F.count("*").alias("published"))
    return (
        batch.groupBy("topic", "partition")
        .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"), F.count("*").alias("read"))
        .join(published, ["topic", "partition"], "left")
        .fillna(0, ["published"])
    )


def access_log_relay_batches(
    spark: SparkSession,
    root: str,
    group: str = RELAY_GROUP,
    max_files_per_trigger: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Per micro-batch and partition of the relay: offset range, messages read and lines published.

    Sizes batches against the trigger interval and shows where unparsable
    lines were dropped.
    """
    run = _run_relay(spark, root, group, max_files_per_trigger, target)
    empty = _no_messages(spark)
    like = _relay_figures(empty, relay_lines(empty, group))
    return read_batches(spark, f"{run}/batch_figures", like=like).select(
        "batch_id", "topic", "partition", "from_offset", "until_offset", "read", "published"
    )


def _wide_table(spark: SparkSession, path: str) -> DataFrame:
    """State of the wide table: per row key, each cell's newest non-null value."""
    like = wide_rows(_no_messages(spark), WIDE_GROUP).drop("_seq")
    return merge_cells(read_batches(spark, path, like=like), ["rowkey"], "batch_id", WIDE_CELLS)


def access_log_wide_ingest(
    spark: SparkSession,
    root: str,
    group: str = WIDE_GROUP,
    max_files_per_trigger: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Ingest access-log messages into the wide table keyed by message id; unparsable lines kept flagged."""
    run = target or new_run_dir(spark, "access_log_wide_ingest")
    commits = CommitLog(spark, f"{run}/commits")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(wide_rows(batch, group).drop("_seq"), f"{run}/wide_table", batch_id)

    stream = _resumed_stream(spark, root, ACCESS_TABLE, group, ["weblog"], max_files_per_trigger)
    positioned_ingest(spark, stream, group, f"{run}/checkpoint", commits, upsert)
    return _wide_table(spark, f"{run}/wide_table").select("rowkey", *WIDE_CELLS)


def access_log_payload_ingest(spark: SparkSession, root: str, group: str = WIDE_GROUP) -> DataFrame:
    """Write access-log lines into the wide table with payload cells only; read back with missing cells as '-1'."""
    path = f"{new_run_dir(spark, 'access_log_payload_ingest')}/wide_table"
    msgs = read_messages(spark, root, [ACCESS_TABLE], topics=["weblog"], columns=["value"])
    write_batch(wide_rows(msgs, group, with_position=False).drop("_seq"), path, 0)
    return _wide_table(spark, path).fillna("-1", WIDE_CELLS).select("rowkey", *WIDE_CELLS)


def _doc_ingest(spark: SparkSession, root: str, group: str, job: str, shape, target: str | None = None) -> str:
    run = target or new_run_dir(spark, job)
    commits = CommitLog(spark, f"{run}/commits")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(shape(log_documents(attach_batch_range(batch), group)), f"{run}/collection", batch_id)

    stream = _resumed_stream(spark, root, ACCESS_TABLE, group, ["weblog"])
    positioned_ingest(spark, stream, group, f"{run}/checkpoint", commits, write)
    return run


def access_log_doc_ingest(
    spark: SparkSession, root: str, group: str = DOC_GROUP, target: str | None = None
) -> DataFrame:
    """Ingest access-log messages as log documents keyed by message id, with batch range fields."""
    run = _doc_ingest(spark, root, group, "access_log_doc_ingest", lambda d: d, target)
    like = log_documents(attach_batch_range(_no_messages(spark)), group)
    docs = newest_per_key(read_batches(spark, f"{run}/collection", like=like), ["id"], ["batch_id"])
    return docs.select(
        "id", "topic", "partition", "from", "offset", "cnt", "ifParseNormal", *ACCESS_LOG_COLUMNS
    )


def access_log_map_ingest(
    spark: SparkSession, root: str, group: str = DOC_GROUP, target: str | None = None
) -> DataFrame:
    """Ingest access-log messages as field-map documents (names ``part`` and ``desport``)."""
    run = _doc_ingest(spark, root, group, "access_log_map_ingest", document_maps, target)
    like = document_maps(log_documents(attach_batch_range(_no_messages(spark)), group))
    return newest_per_key(read_batches(spark, f"{run}/collection", like=like), ["id"], ["batch_id"]).select("id", "doc")


ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in ACCESS_LOG_COLUMNS],
        T.StructField("dayid", T.StringType()),
        T.StructField("hourid", T.StringType()),
    ]
)


def archive_rows(messages: DataFrame) -> DataFrame:
    """Valid lines with their position and the day and hour folders of message time (UTC)."""
    v = valid_access_log(messages, keep=[*ENVELOPE_KEY, "timestamp"])
    return v.select(
        *ENVELOPE_KEY,
        *ACCESS_LOG_COLUMNS,
        utc_day_text(F.col("timestamp")).alias("dayid"),
        utc_hour_text(F.col("timestamp")).alias("hourid"),
    )


def access_log_orc_archive(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Archive valid access-log lines as ORC under dayid=/hourid= folders, exactly once.

    The stream drops repeated deliveries with its deduplication state and
    writes through the file sink, whose commit log makes every batch land
    once even when a batch is retried after a restart.
    """
    run = target or new_run_dir(spark, "access_log_orc_archive")
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    stream = message_stream(spark, root, ACCESS_TABLE, ACCESS_TOPICS).dropDuplicates(MESSAGE_KEY)
    # A few writers per folder per batch: each task writes one file per folder it holds.
    spread = F.pmod(F.col("offset"), F.lit(ARCHIVE_FILES_PER_FOLDER))
    rows = archive_rows(stream).repartition("dayid", "hourid", spread)
    writer = rows.writeStream.format("orc").partitionBy("dayid", "hourid").option("path", f"{run}/weblog_orc")
    drain(writer, f"{run}/checkpoint")
    archived = spark.read.schema(ARCHIVE_SCHEMA).orc(f"{run}/weblog_orc")
    return archived.select(*ENVELOPE_KEY, "dayid", "hourid", *ACCESS_LOG_COLUMNS)


def _order_rows(pairs: DataFrame) -> DataFrame:
    """Well-formed pairs as order rows with the order that decides between rewrites."""
    return pairs.where(F.col("reason").isNull()).select(
        F.col("id_text").alias("orderid"), "name", "timestamp", "partition", "offset"
    )


def order_pair_upsert(
    spark: SparkSession,
    root: str,
    group: str = ORDER_UPSERT_GROUP,
    max_files_per_trigger: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert ``name,orderid`` messages into an orders table keyed by orderid; malformed ones quarantined.

    A later message (by timestamp, partition, offset) for an order id replaces
    its name; replaying a batch rewrites the same rows.
    """
    run = target or new_run_dir(spark, "order_pair_upsert")
    commits = CommitLog(spark, f"{run}/commits")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        pairs = text_pairs(batch).persist()
        try:
            write_batch(pairs.where(F.col("reason").isNotNull()).select(*ENVELOPE_KEY, "value", "reason"), f"{run}/quarantine", batch_id)
            write_batch(_order_rows(pairs), f"{run}/orders", batch_id)
        finally:
            pairs.unpersist()

    stream = _resumed_stream(spark, root, ORDER_TABLE, group, ["orders"], max_files_per_trigger)
    positioned_ingest(spark, stream, group, f"{run}/checkpoint", commits, upsert)
    orders = read_batches(spark, f"{run}/orders", like=_order_rows(text_pairs(_no_messages(spark))))
    return newest_per_key(orders, ["orderid"], ["timestamp", "partition", "offset"]).select("orderid", "name")


def _ledger_rows(fresh: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Loaded rows, quarantined messages and new partition offsets of one batch, as one ledger batch.

    With the ``earlier`` ledger, a partition's offset is never below one stored before.
    """
    pairs = strict_pairs(fresh)
    rows = pairs.select(
        F.lit("row").alias("kind"), *ENVELOPE_KEY, "name", "id", F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("value"),
    ).where(F.col("reason").isNull() & F.col("id").isNotNull())
    bad = pairs.where(F.col("reason").isNotNull()).select(
        F.lit("quarantine").alias("kind"), *ENVELOPE_KEY, F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("int").alias("id"), "reason", "value",
    )
    ends = fresh.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"))
    if earlier is not None:
        stored = earlier.where("kind = 'offset'").groupBy("topic", "partition").agg(F.max("offset").alias("stored"))
        ends = ends.join(stored, ["topic", "partition"], "left").withColumn("offset", F.greatest("offset", "stored"))
    offsets = ends.select(
        F.lit("offset").alias("kind"), "topic", "partition", "offset", F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("int").alias("id"), F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("value"),
    )
    return rows.unionByName(bad).unionByName(offsets)


def transactional_load(
    spark: SparkSession,
    root: str,
    group: str,
    topic: str = "orders",
    max_files_per_trigger: int | None = None,
    target: str | None = None,
) -> str:
    """Load strict ``name,id`` pairs with the partition offsets advanced in the same commit.

    Each micro-batch is written as one ledger batch holding its loaded rows,
    its quarantined messages and the new offset of every partition it read.
    The ledger batch becomes visible in one job commit, so a failure before
    the commit leaves neither rows nor offsets, and a replay rewrites the same
    batch. The first start is at the group's stored offsets, or 0, without
    clamping. Later ones load what the ledger does not hold yet, also with a new
    checkpoint, and the offsets in it never go back. Returns the ledger folder.
    """
    run = target or new_run_dir(spark, f"transactional_load_{group}")
    ledger = f"{run}/ledger"
    shape = _ledger_rows(_no_messages(spark))
    stored = off.group_positions(read_table(spark, root, "consumer_offsets"), group, [topic])

    def not_loaded(batch: DataFrame, batch_id: int) -> DataFrame:
        """Messages that no earlier ledger batch holds as a row or in quarantine, in whatever order they arrive."""
        done = read_batches(spark, ledger, like=shape).where((F.col("kind") != "offset") & (F.col("batch_id") < batch_id))
        lowest, highest = batch.agg(F.min("offset"), F.max("offset")).first()
        done = done.where(F.col("offset").between(F.lit(lowest), F.lit(highest)))
        return batch.join(done.select(*ENVELOPE_KEY), ENVELOPE_KEY, "left_anti")

    def load(batch: DataFrame, batch_id: int) -> None:
        fresh = not_loaded(distinct_messages(batch), batch_id).persist()
        try:
            if not fresh.isEmpty():
                earlier = read_batches(spark, ledger, like=shape).where(F.col("batch_id") < batch_id)
                write_batch(_ledger_rows(fresh, earlier), ledger, batch_id)
        finally:
            fresh.unpersist()

    starts = stored.withColumnRenamed("stored", "_stored")
    stream = (
        message_stream(spark, root, ORDER_TABLE, [topic], max_files_per_trigger=max_files_per_trigger)
        .join(F.broadcast(starts), ["topic", "partition"], "left")
        .where(F.col("offset") >= F.coalesce(F.col("_stored"), F.lit(0)))
        .drop("_stored")
    )
    drain(stream.writeStream.foreachBatch(load), f"{run}/checkpoint")
    return ledger


def order_pair_transactional_load(
    spark: SparkSession,
    root: str,
    group: str = ORDER_TX_GROUP,
    max_files_per_trigger: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Loaded pairs of a transactional load: rows and offsets committed together, exactly once."""
    ledger = transactional_load(spark, root, group, max_files_per_trigger=max_files_per_trigger, target=target)
    rows = read_batches(spark, ledger, like=_ledger_rows(_no_messages(spark))).where(F.col("kind") == "row")
    return rows.select(*ENVELOPE_KEY, "name", "id")


def order_pair_batched_load(
    spark: SparkSession, root: str, group: str = ORDER_BATCH_GROUP, target: str | None = None
) -> DataFrame:
    """Pairs loaded in batched inserts with their source partition; offsets stored with the data."""
    ledger = transactional_load(spark, root, group, target=target)
    rows = read_batches(spark, ledger, like=_ledger_rows(_no_messages(spark))).where(F.col("kind") == "row")
    return rows.select(F.col("partition").alias("tpartition"), "offset", "name", "id")


def checkpointed_batch_counts(
    spark: SparkSession,
    root: str,
    group: str = COUNT_GROUP,
    max_files_per_trigger: int | None = None,
    first_run_batches: int = 1,
    target: str | None = None,
) -> DataFrame:
    """Messages per partition over all batches of a stream that is stopped and restarted from its checkpoint.

    Each non-empty batch records its count per partition and its time. The
    first run is stopped after ``first_run_batches`` batches; the second run
    starts from the same checkpoint and drains the rest, so nothing is lost or
    counted twice.
    """
    run = target or new_run_dir(spark, "checkpointed_batch_counts")
    commits = CommitLog(spark, f"{run}/commits")

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("topic", "partition").agg(F.count("*").alias("messages")).withColumn(
            "batch_time", F.current_timestamp()
        )

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(counts(batch), f"{run}/batch_counts", batch_id)

    for stop_after in (first_run_batches, None):
        stream = message_stream(spark, root, ACCESS_TABLE, ["weblog"], max_files_per_trigger=max_files_per_trigger)
        positioned_ingest(spark, stream, group, f"{run}/checkpoint", commits, record, stop_after_batches=stop_after)
    like = counts(_no_messages(spark))
    return read_batches(spark, f"{run}/batch_counts", like=like).groupBy("topic", "partition").agg(
        F.sum("messages").alias("messages")
    )
