"""The wide-column log table: cells, versions, decoding and rows.

A stored cell is (rowkey, family, qualifier, value bytes, cell_ts). Several
versions of a cell may exist; reads take the newest. Row keys begin with a
hash of the source partition followed by the zero-padded offset, so a key
range is one source partition in offset order and a range filter on the
Parquet ``rowkey`` column is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsluice.functions.cells import cell_int_text, cell_text

CELL_KEY = ["rowkey", "family", "qualifier"]
# Qualifiers of a stored log row, in column order.
LOG_QUALIFIERS = [
    "topic", "part", "offset", "ifParseNormal", "houseid", "gathertime",
    "srcip", "destip", "srcport", "desport", "url",
]
# Numeric cells that may hold a big-endian binary integer of this many bytes.
BINARY_INT_WIDTH = {"part": 4, "offset": 8}
# Text of a cell that was never written.
MISSING_CELL = "-1"


def key_range(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Cells whose row key lies in [start, stop), compared as UTF-8 bytes."""
    if start is not None:
        cells = cells.where(F.col("rowkey") >= F.lit(start))
    if stop is not None:
        cells = cells.where(F.col("rowkey") < F.lit(stop))
    return cells


def latest_versions(cells: DataFrame) -> DataFrame:
    """Only the newest version (greatest cell_ts) of every cell, columns unchanged."""
    return cells.groupBy(*CELL_KEY).agg(
        F.max_by("value", "cell_ts").alias("value"), F.max("cell_ts").alias("cell_ts")
    ).select(*CELL_KEY, "value", "cell_ts")


def decoded_value(qualifier, value):
    """Cell text: UTF-8 with replacement; part and offset may be binary integers."""
    out = cell_text(value)
    for name, width in BINARY_INT_WIDTH.items():
        out = F.when(qualifier == F.lit(name), cell_int_text(value, width)).otherwise(out)
    return out


def decoded_cells(cells: DataFrame, family: str = "info") -> DataFrame:
    """Newest cell of each (rowkey, qualifier) of ``family``, decoded to text."""
    newest = latest_versions(cells.where(F.col("family") == F.lit(family)))
    return newest.select(
        "rowkey", "qualifier", decoded_value(F.col("qualifier"), F.col("value")).alias("value"), "cell_ts"
    )


def rows_from_cells(cells: DataFrame, family: str = "info") -> DataFrame:
    """One text row per row key from its newest cells; a missing cell reads as ``"-1"``, an empty one stays empty."""
    newest = [
        F.max_by("value", F.when(F.col("qualifier") == F.lit(q), F.col("cell_ts"))).alias(q) for q in LOG_QUALIFIERS
    ]
    rows = cells.where((F.col("family") == F.lit(family)) & F.col("qualifier").isin(LOG_QUALIFIERS))
    return rows.groupBy("rowkey").agg(*newest).select(
        "rowkey",
        *[F.coalesce(decoded_value(F.lit(q), F.col(q)), F.lit(MISSING_CELL)).alias(q) for q in LOG_QUALIFIERS],
    )
