"""Small-file compaction: plan output file counts and rewrite partition folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsluice.operators.compaction import DEFAULT_TARGET_BYTES, compact_table, compaction_plan as plan_from_listing
from logsluice.sources.tables import read_table

COMPACTION_PLAN_SQL = """
WITH f AS (SELECT path, length FROM file_listing WHERE NOT regexp_matches(path, '/[_.][^/]*(/|$)'))
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, count(*) AS files, sum(length)::BIGINT AS bytes,
       CAST(ceil(sum(length) / 134217728) AS BIGINT) AS target_files
FROM f GROUP BY 1 HAVING sum(length) > 0
"""


def compaction_plan(spark: SparkSession, root: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Output file count per folder of small files for a 128 MiB target, from a file listing."""
    return plan_from_listing(read_table(spark, root, "file_listing"), target_bytes)


def compact_small_files(
    spark: SparkSession,
    source_root: str,
    output_root: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    partition_columns: tuple[str, ...] = ("dayid", "hourid"),
) -> DataFrame:
    """Rewrite each dayid=/hourid= folder of small ORC files into fewer files of the target size.

    The compacted copy is written under ``output_root`` and verified folder by
    folder; the source files are left in place.
    """
    return compact_table(spark, source_root, output_root, list(partition_columns), target_bytes, "orc")
