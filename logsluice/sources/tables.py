"""Batch readers of the stored tables.

Tables are Parquet, one table per name under a root folder. Column lists and
filters stay declarative so Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic", "partition", "offset"]


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(root, name))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: repeated deliveries of a (topic, partition, offset) count once.

    Copies of a message are identical rows, so a row-level ``distinct`` over
    any projection that includes the message key is exact. It plans as a hash
    aggregate on the row (no sort of the whole table), and the shuffle spreads
    evenly whatever the skew of houses, keys or partitions. Project the needed
    columns first: nothing can be pruned through a row-level distinct.
    """
    missing = [c for c in MESSAGE_KEY if c not in messages.columns]
    if missing:
        raise ValueError(f"the message key columns {missing} must be kept to drop repeated deliveries")
    return messages.distinct()


def read_messages(
    spark: SparkSession,
    root: str,
    tables: Iterable[str],
    topics: Iterable[str] | None = None,
    distinct: bool = True,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read captured message tables together, optionally only some topics and columns, copies dropped."""
    cols = list(columns) if columns is not None else None
    if cols is not None:
        cols = [c for c in MESSAGE_KEY if c not in cols] + cols
    frames = [read_table(spark, root, t) for t in tables]
    if cols is not None:
        frames = [f.select(*cols) for f in frames]
    df = frames[0]
    for other in frames[1:]:
        df = df.unionByName(other)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return distinct_messages(df) if distinct else df
