"""Keyed SQL-style tables: upserts by key and reads with projection and filters.

Tables are written with replay-safe keyed writes (``operators.keyed``): a
write never truncates the table, rows of keys absent from the input stay, and
writing the same input twice equals writing it once. Reads select columns and
filter declaratively, so the scan reads only the named columns and pushes the
filter down (to Parquet here, and the same code pushes into a JDBC source).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.functions.time import utc_day
from logsluice.operators.keyed import bind_positions, newest_per_key, read_batches, write_batch
from logsluice.operators.merge import MergedTable
from logsluice.sources.tables import read_table

# Host region kept by the web statistics reads.
WEB_STAT_HOST = "EU"
# Column names bound to the positions of company tuples.
POSITIONAL_COLUMNS = ["id", "col1", "col2", "col3"]

COMPANY_TABLE_UPSERT_SQL = """
SELECT areacode, code, arg_max({'name': companyname}, (updated_at, record_id)).name AS companyname
FROM company_records GROUP BY areacode, code
"""

COMPANY_DAILY_MERGE_SQL = """
WITH c AS (
    SELECT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day, areacode, code,
           arg_max({'name': companyname}, (updated_at, record_id)) AS new
    FROM company_records GROUP BY ALL
), o AS (SELECT *, lag(new) OVER (PARTITION BY areacode, code ORDER BY day) AS old FROM c),
n AS (
    SELECT day, count(*) FILTER (WHERE old IS NULL) AS inserted,
           count(*) FILTER (WHERE old IS NOT NULL AND old.name IS DISTINCT FROM new.name) AS replaced,
           count(*) FILTER (WHERE old IS NOT NULL AND old.name IS NOT DISTINCT FROM new.name) AS unchanged
    FROM o GROUP BY day
)
SELECT *, CAST(sum(inserted) OVER (ORDER BY day) AS BIGINT) AS table_rows FROM n
"""

POSITIONAL_TABLE_UPSERT_SQL = """
SELECT record_id AS id, areacode AS col1, code AS col2, companyname AS col3 FROM company_records
"""

WEB_STAT_FILTER_SQL = """
SELECT host, domain, feature, stat_date AT TIME ZONE 'UTC' AS stat_date, core_ms, db_ms, active_visitors
FROM web_stats WHERE host = 'EU'
"""

WEB_STAT_PROJECTED_READ_SQL = "SELECT host, domain FROM web_stats WHERE host = 'EU'"

WEB_STAT_MAPS_READ_SQL = "SELECT MAP {'host': host, 'domain': domain} AS fields FROM web_stats"

WEB_STAT_MAPS_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM web_stats) AS rows, host, domain
FROM web_stats ORDER BY host NULLS FIRST, domain NULLS FIRST LIMIT 1
"""


def sql_table_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a whole SQL table over JDBC (column pruning and filters reach the database)."""
    return spark.read.jdbc(url, table, properties=properties or {})


def company_table_upsert(spark: SparkSession, root: str, target: str | None = None, load: int = 0) -> DataFrame:
    """Apply company changes to a table keyed by (areacode, code) and return its state.

    The changes are written twice (a replay) to show that the second write
    changes nothing. A table in the folder ``target`` keeps the rows of earlier
    loads; ``load`` numbers this one, and a repeated number replaces that load.
    """
    path = f"{target or new_run_dir(spark, 'company_table_upsert')}/companies"
    changes = read_table(spark, root, "company_records").select("areacode", "code", "companyname", "updated_at", "record_id")
    for _ in range(2):
        write_batch(changes, path, load)
    state = newest_per_key(
        read_batches(spark, path, like=changes).drop("batch_id"), ["areacode", "code"], ["updated_at", "record_id"]
    )
    return state.select("areacode", "code", "companyname")


def positional_table_upsert(spark: SparkSession, root: str, target: str | None = None, load: int = 0) -> DataFrame:
    """Save untyped company tuples by binding positions to column names, keyed by ``id``.

    ``target`` and ``load`` are as in ``company_table_upsert``.
    """
    path = f"{target or new_run_dir(spark, 'positional_table_upsert')}/records"
    tuples = read_table(spark, root, "company_records").select("record_id", "areacode", "code", "companyname")
    rows = bind_positions(tuples, POSITIONAL_COLUMNS)
    write_batch(rows, path, load)
    state = newest_per_key(read_batches(spark, path, like=rows), ["id"], ["batch_id"])
    return state.select(*POSITIONAL_COLUMNS)


def web_stat_filter(spark: SparkSession, root: str, host: str = WEB_STAT_HOST) -> DataFrame:
    """Rows of one host region (exact match), all columns."""
    return read_table(spark, root, "web_stats").where(F.col("host") == F.lit(host))


def web_stat_projected_read(spark: SparkSession, root: str, host: str = WEB_STAT_HOST) -> DataFrame:
    """Only host and domain, filtered on host: the scan reads no other column."""
    return read_table(spark, root, "web_stats").select("host", "domain").where(F.col("host") == F.lit(host))


def web_stat_maps_read(spark: SparkSession, root: str, columns: tuple[str, ...] = ("host", "domain")) -> DataFrame:
    """Named columns as one name-to-text map per row."""
    entries = []
    for c in columns:
        entries += [F.lit(c), F.col(c).cast("string")]
    return read_table(spark, root, "web_stats").select(F.create_map(*entries).alias("fields"))


def web_stat_maps_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the map read and host and domain of its first row by key."""
    maps = web_stat_maps_read(spark, root)
    first = maps.orderBy(F.col("fields")["host"], F.col("fields")["domain"]).limit(1)
    return first.select(
        F.lit(maps.count()).alias("rows"),
        F.col("fields")["host"].alias("host"),
        F.col("fields")["domain"].alias("domain"),
    )


def company_daily_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge company changes day by day into the table that earlier loads left.

    Returns how many keys each day's load inserted, replaced and left unchanged, and the
    rows of the table after it. The table stays in the folder ``target``; a day merged
    again reports and leaves the same.
    """
    keys = ["areacode", "code"]
    records = read_table(spark, root, "company_records").withColumn("day", utc_day(F.col("updated_at")))
    table = MergedTable(f"{target or new_run_dir(spark, 'company_daily_merge')}/companies", records.select(*keys, "companyname"), keys)
    for row in records.select("day").distinct().orderBy("day").collect():
        changes = newest_per_key(records.where(F.col("day") == F.lit(row["day"])), keys, ["updated_at", "record_id"])
        table.merge(changes, (row["day"] - dt.date(1970, 1, 1)).days)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per load
    return (
        table.changes()
        .withColumn("day", F.date_from_unix_date(F.col("load").cast("int")))
        .select("day", "inserted", "replaced", "unchanged", F.sum("inserted").over(so_far).alias("table_rows"))
    )
