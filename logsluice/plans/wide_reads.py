"""Reads and maintenance of the wide-column log table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.operators import wide_table as wt
from logsluice.sources.tables import read_table

# Source partition whose rows the range scan reads: topic, group and partition of the stored rows.
HISTORY_TOPIC = "weblog_hist"
HISTORY_GROUP = "wide-ingest"
HISTORY_PARTITION = 1

WIDE_CELL_LATEST_VERSIONS_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, cell_ts) AS value, max(cell_ts) AT TIME ZONE 'UTC' AS cell_ts
FROM wide_cells GROUP BY rowkey, family, qualifier
"""


def partition_key_range(topic: str, group: str, partition: int) -> tuple[str, str]:
    """Row-key range [start, stop) holding exactly one source partition's rows.

    Keys of a partition share the hash prefix followed by ``|``; ``}`` sorts
    right after ``|``, so the range ends just past the partition.
    """
    prefix = hashlib.md5(f"{topic}|{group}|{partition}".encode("utf-8")).hexdigest()
    return prefix + "|", prefix + "}"


def wide_table_read(
    spark: SparkSession, root: str, part: str = "1", start: str | None = None, stop: str | None = None
) -> DataFrame:
    """The stored log rows of one partition as text rows, failed parses included.

    Cells are read in the optional row-key range (pushed into the scan), and one
    aggregate per row key takes the newest version of each cell, with missing
    cells as ``"-1"``.
    """
    cells = wt.key_range(read_table(spark, root, "wide_cells"), start, stop)
    return wt.rows_from_cells(cells).where(F.col("part") == F.lit(part))


def wide_cell_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide table with only the newest version of every cell, and read it back.

    Each file holds a range of row keys of its own, so a range scan opens few files.
    """
    latest = wt.latest_versions(read_table(spark, root, "wide_cells").repartitionByRange("rowkey"))
    path = f"{new_run_dir(spark, 'wide_cell_latest_versions')}/wide_cells"
    latest.sortWithinPartitions("rowkey").write.parquet(path)
    return spark.read.parquet(path)


def wide_rowkey_range_scan(
    spark: SparkSession,
    root: str,
    start: str | None = None,
    stop: str | None = None,
) -> DataFrame:
    """Newest version of each cell, as text, over a row-key range (one source partition by default)."""
    if start is None and stop is None:
        start, stop = partition_key_range(HISTORY_TOPIC, HISTORY_GROUP, HISTORY_PARTITION)
    cells = wt.key_range(read_table(spark, root, "wide_cells"), start, stop)
    return wt.decoded_cells(cells).select("rowkey", "qualifier", "value", "cell_ts")
