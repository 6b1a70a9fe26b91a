"""Small-file compaction of partitioned file tables.

Planning works on a file listing: one row per file with its path and length.
Compaction reads a partitioned table, spreads each partition folder's rows
over the planned number of output files with a deterministic hash, writes the
result under a new root, and verifies row counts and contents per folder before
reporting success. The source files are never moved or removed: the compacted copy is
published as a new folder, so a failed or retried run loses and duplicates
nothing, and switching readers to it is a single step for the caller.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Default output file size: 128 MiB.
DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
# Marker folder of a streaming file sink's commit log.
STREAMING_SINK_LOG = "_spark_metadata"


def data_files(listing: DataFrame) -> DataFrame:
    """Files that hold data: no path component starts with ``_`` or ``.``."""
    return listing.where(~F.col("path").rlike(r"/[_.][^/]*(/|$)"))


def directory_of(path_col) -> F.Column:
    """The folder of a path: everything before the last ``/``."""
    return F.regexp_extract(path_col, r"^(.*)/[^/]*$", 1)


def compaction_plan(listing: DataFrame, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Per folder with data: files, bytes and ``ceil(bytes / target)`` output files; empty folders skipped."""
    return (
        data_files(listing)
        .groupBy(directory_of(F.col("path")).alias("directory"))
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .where(F.col("bytes") > 0)
        .withColumn("target_files", F.ceil(F.col("bytes") / F.lit(target_bytes)).cast("long"))
    )


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Path and length of every data file under ``root`` (file contents are not read)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "length")


def written_by_stream(spark: SparkSession, root: str) -> bool:
    """True when ``root`` holds a streaming file sink's commit log (its files are listed by name)."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
            f"{root.rstrip('/')}/{STREAMING_SINK_LOG}"
        ).limit(1).count()
        return True
    except AnalysisException:
        return False


def partition_dir(path, partition_columns: list[str]):
    """The ``c1=v1/c2=v2`` folder of a file path, or ``""`` when the file is not in such a folder."""
    pattern = "/".join(f"{re.escape(c)}=[^/]*" for c in partition_columns)
    return F.regexp_extract(path, f"(?:^|/)({pattern})/[^/]*$", 1)


def _rows_by_folder(spark: SparkSession, root: str, partition_columns: list[str], fmt: str) -> DataFrame:
    """Rows of a partitioned table with their folder and partition values as text, in one listing.

    Partition values are read from each file's own path (``hourid=08`` stays
    ``"08"``), so no type inference pass over the folders is needed.
    """
    rows = spark.read.format(fmt).option("recursiveFileLookup", "true").load(root)
    rows = rows.withColumn("directory", partition_dir(F.col("_metadata.file_path"), partition_columns))
    for c in partition_columns:
        rows = rows.withColumn(c, F.regexp_extract(F.col("directory"), f"(?:^|/){re.escape(c)}=([^/]*)", 1))
    return rows.where(F.col("directory") != F.lit(""))


def compact_table(
    spark: SparkSession,
    source_root: str,
    output_root: str,
    partition_columns: list[str],
    target_bytes: int = DEFAULT_TARGET_BYTES,
    fmt: str = "orc",
) -> DataFrame:
    """Rewrite each partition folder of ``source_root`` into at most ``ceil(bytes / target)`` files.

    Returns one row per folder: directory, files_before, rows_before,
    files_after, rows_after, status (``merge success`` when row counts and
    contents match and the file bound holds, else ``merge failed``). Folders
    without data are skipped. A file outside the partition folders would have no
    place in the copy, so such a source is refused before anything is written. Each side is listed once for file sizes and read once
    for rows; file contents are never read for the listing.
    """
    if written_by_stream(spark, source_root):
        raise ValueError(f"{source_root} is written by a streaming file sink; its files are listed by name")
    files = (
        file_listing(spark, source_root)
        .where(F.col("length") > 0)
        .withColumn("directory", partition_dir(F.col("path"), partition_columns))
    )
    stray = files.where(F.col("directory") == F.lit("")).first()
    if stray is not None:
        raise ValueError(f"{stray['path']} lies outside the {'/'.join(partition_columns)} folders; move it into one first")
    plan = (
        files.groupBy("directory")
        .agg(F.count("*").alias("files_before"), F.sum("length").alias("bytes"))
        .withColumn("target_files", F.greatest(F.ceil(F.col("bytes") / F.lit(target_bytes)), F.lit(1)).cast("long"))
    )
    rows = _rows_by_folder(spark, source_root, partition_columns, fmt)
    data_cols = [c for c in rows.columns if c not in partition_columns and c != "directory"]
    # The plan has one short row per folder. Without the hint Spark would size it by the listed files' bytes
    # and shuffle all rows on a few folder names.
    planned = rows.join(F.broadcast(plan.select("directory", "target_files")), "directory")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in data_cols]), F.col("target_files"))
    out = planned.withColumn("_bucket", bucket).repartition(*[F.col(c) for c in partition_columns], F.col("_bucket"))
    out.select(*data_cols, *partition_columns).write.mode("errorifexists").partitionBy(*partition_columns).format(
        fmt
    ).save(output_root)

    # The sum of row hashes does not depend on the order of rows, and repeated rows count each time.
    content = F.sum(F.xxhash64(*[F.col(c) for c in data_cols]).cast("decimal(20,0)"))
    rows_before = rows.groupBy("directory").agg(F.count("*").alias("rows_before"), content.alias("content_before"))
    after = _rows_by_folder(spark, output_root, partition_columns, fmt)
    rows_after = after.groupBy("directory").agg(F.count("*").alias("rows_after"), content.alias("content_after"))
    files_after = (
        file_listing(spark, output_root)
        .withColumn("directory", partition_dir(F.col("path"), partition_columns))
        .groupBy("directory")
        .agg(F.count("*").alias("files_after"))
    )
    report = (
        plan.join(rows_before, "directory", "left")
        .join(files_after, "directory", "left")
        .join(rows_after, "directory", "left")
        .fillna(0, ["rows_before", "files_after", "rows_after"])
    )
    ok = (
        (F.col("rows_after") == F.col("rows_before"))
        & F.col("content_after").eqNullSafe(F.col("content_before"))
        & F.col("files_after").between(1, F.col("target_files"))
    )
    return report.select(
        "directory",
        "files_before",
        "rows_before",
        "files_after",
        "rows_after",
        F.when(ok, F.lit("merge success")).otherwise(F.lit("merge failed")).alias("status"),
    )
