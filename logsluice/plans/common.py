"""Inputs shared by the jobs: the captured topics and their parsed forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsluice.operators.access_log import parse_access_log, valid_access_log
from logsluice.sources.tables import MESSAGE_KEY, distinct_messages, read_messages

ACCESS_TABLE = "access_messages"
WORD_TABLE = "word_messages"
ORDER_TABLE = "order_messages"
MESSAGE_TABLES = [ACCESS_TABLE, WORD_TABLE, ORDER_TABLE]
ACCESS_TOPICS = ["weblog", "weblog_edge"]


def access_messages(
    spark: SparkSession, root: str, distinct: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """The access-log topics, one row per message (only ``columns`` besides the key, when given)."""
    return read_messages(spark, root, [ACCESS_TABLE], distinct=distinct, columns=columns)


def all_messages(
    spark: SparkSession, root: str, distinct: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """The three captured topics together."""
    return read_messages(spark, root, MESSAGE_TABLES, distinct=distinct, columns=columns)


def parsed_access(spark: SparkSession, root: str) -> DataFrame:
    """Every access-log message with ``valid`` and the seven fields."""
    return parse_access_log(access_messages(spark, root, columns=["timestamp", "value"]))


def valid_lines(spark: SparkSession, root: str, fields: list[str], distinct: bool = True) -> DataFrame:
    """Valid access-log lines with the message key, timestamp and the named fields.

    Lines are parsed and filtered before repeated deliveries are dropped:
    copies of a message parse to identical rows, so the deduplicating shuffle
    carries only the key, the timestamp and the needed fields, never the whole
    line, and never an invalid one. ``distinct=False`` keeps repeated
    deliveries, for results they cannot change (distinct counts, minima,
    maxima).
    """
    msgs = access_messages(spark, root, distinct=False, columns=["timestamp", "value"])
    lines = valid_access_log(msgs, fields=fields, keep=[*MESSAGE_KEY, "timestamp"])
    return distinct_messages(lines) if distinct else lines
