"""Orders from a strict parser, and the repair of messages that it put in quarantine.

``target``/orders is the table of orders, ``target``/quarantine what a load rejected and
``target``/repaired the keys of messages that a replay has brought in since. Loads and
replays are numbered by the caller; one that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.functions.numbers import strict_int
from logsluice.operators.keyed import BATCH_COLUMN, newest_per_key, read_batches, write_batch
from logsluice.operators.merge import MergedTable
from logsluice.operators.pairs import split_pair, strict_pairs
from logsluice.plans.common import ORDER_TABLE
from logsluice.sources.tables import MESSAGE_KEY, read_messages

ORDERS = "id long, name string, timestamp timestamp, partition int, offset long, replayed boolean"
QUARANTINE = "topic string, partition int, offset long, timestamp timestamp, value string, reason string"
#: What decides which of two messages of an order is the later one.
SEQUENCE = ["timestamp", "partition", "offset"]

ORDER_QUARANTINE_REPLAY_SQL = r"""
WITH m AS (
    SELECT DISTINCT "topic", "partition", "offset", "timestamp",
           string_split(regexp_replace(value, ',+$', ''), ',') AS parts
    FROM order_messages WHERE "topic" = 'orders' AND value IS NOT NULL
), p AS (
    SELECT *, parts[1] AS name, parts[2] AS given, trim(parts[2], ' ') AS bare FROM m WHERE len(parts) >= 2
), i AS (
    SELECT *, CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN TRY_CAST(ltrim(bare, '+') AS BIGINT) END AS id,
           regexp_full_match(given, '[+-]?[0-9]+') AS strict FROM p
), w AS (
    SELECT id, arg_max({'name': name, 'replayed': NOT (strict AND id BETWEEN -2147483648 AND 2147483647)},
                       ("timestamp", "partition", "offset")) AS win
    FROM i WHERE id IS NOT NULL GROUP BY id
)
SELECT id, win.name AS name, win.replayed AS replayed FROM w
"""


def orders_table(spark: SparkSession, target: str) -> MergedTable:
    """The orders of ``target``, one row per id."""
    return MergedTable(f"{target}/orders", spark.createDataFrame([], ORDERS), ["id"])


def _merge_newer(table: MergedTable, pairs: DataFrame, load: int, replayed: bool) -> None:
    """Put the latest pair of each id into the table, unless the table holds a later one."""
    given = pairs.select(F.col("id").cast("long").alias("id"), "name", *SEQUENCE, F.lit(replayed).alias("replayed"))
    held = table.rows(load).select("id", F.struct(*SEQUENCE).alias("held"))
    newest = newest_per_key(given, ["id"], SEQUENCE).join(held, "id", "left")
    table.merge(newest.where(F.col("held").isNull() | (F.struct(*SEQUENCE) > F.col("held"))), load)


def load_orders(spark: SparkSession, messages: DataFrame, target: str, load: int) -> None:
    """Merge messages with a 32-bit integer id into the orders; all others go to the quarantine."""
    pairs = strict_pairs(messages).persist()
    try:
        rejected = pairs.where(F.col("reason").isNotNull())
        write_batch(rejected.select(*MESSAGE_KEY, "timestamp", "value", "reason"), f"{target}/quarantine", load)
        _merge_newer(orders_table(spark, target), pairs.where(F.col("reason").isNull()), load, replayed=False)
    finally:
        pairs.unpersist()


def quarantined(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """Rejected messages that no replay has repaired, or none before replay ``before``."""
    rejected = read_batches(spark, f"{target}/quarantine", like=spark.createDataFrame([], QUARANTINE)).drop(BATCH_COLUMN)
    repaired = read_batches(spark, f"{target}/repaired", like=rejected.select(*MESSAGE_KEY).limit(0))
    if before is not None:
        repaired = repaired.where(F.col(BATCH_COLUMN) < before)
    return rejected.join(repaired, MESSAGE_KEY, "left_anti")


def replay_quarantine(spark: SparkSession, target: str, load: int) -> None:
    """Parse the quarantine again, with spaces around the id and 64 bits allowed, and merge what is right now."""
    bare = F.trim(F.col("id_text"))
    pairs = split_pair(quarantined(spark, target, load)).withColumn("id", strict_int(bare, "long"))
    repaired = pairs.where(F.col("id").isNotNull()).persist()
    try:
        if repaired.isEmpty():
            return
        _merge_newer(orders_table(spark, target), repaired, load, replayed=True)
        write_batch(repaired.select(*MESSAGE_KEY), f"{target}/repaired", load)
    finally:
        repaired.unpersist()


def order_quarantine_replay(spark: SparkSession, root: str, topic: str = "orders", target: str | None = None) -> DataFrame:
    """Load all orders with the strict parser, then repair the quarantine without overwriting newer orders.

    Returns the orders: id, name, and whether the replay brought them.
    """
    target = target or new_run_dir(spark, "order_quarantine_replay")
    messages = read_messages(spark, root, [ORDER_TABLE], topics=[topic], columns=["timestamp", "value"])
    load_orders(spark, messages, target, 0)
    replay_quarantine(spark, target, 1)
    return orders_table(spark, target).rows().select("id", "name", "replayed")
