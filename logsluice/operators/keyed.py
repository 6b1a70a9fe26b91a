"""Replay-safe keyed tables on plain files.

A keyed table is a folder of batches. Each write lands in its own ``batch_id``
partition with dynamic partition overwrite, so writing a batch again replaces
exactly that batch and nothing else: a replay after a failure rewrites the
same rows, and the table is never truncated. Reading resolves each key to its
newest row by an explicit order, with partial aggregation per task so a hot key
costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, replacing any earlier copy of that batch."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN, *(partition_by or []))
        .format(fmt)
        .save(path)
    )


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet", like: DataFrame | None = None) -> DataFrame:
    """All batches of a keyed table (with their ``batch_id``).

    ``like`` is what a batch written to the table looks like (typically the
    writer applied to an empty input). It keeps text in folder names text, and
    when nothing has been written yet, an empty table of that shape is returned
    instead of failing.
    """
    if like is None:
        return spark.read.format(fmt).load(path)
    return _read_if_there(spark, path, T.StructType([*like.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())]), fmt)


def read_folder(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The Parquet files of one folder, with the columns of ``like``; no rows if there is no such folder."""
    return _read_if_there(spark, path, like.schema, "parquet")


def _read_if_there(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def newest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (a replace-the-row upsert)."""
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), ordering).alias("_row"))
        .select(*keys, "_row.*")
    )


def merge_cells(df: DataFrame, keys: list[str], order: str | Column, cells: list[str]) -> DataFrame:
    """One row per key where each cell takes its newest non-null value (absent cells keep old values)."""
    o = F.col(order) if isinstance(order, str) else order
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in cells]
    return df.groupBy(*keys).agg(*aggs)


def upsert_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    batch_id: int,
    keys: list[str],
    order: list[str | Column],
) -> DataFrame:
    """Write a batch of changes and return the table state: newest row per key over all batches."""
    write_batch(df, path, batch_id)
    table = read_batches(spark, path)
    return newest_per_key(table, keys, [*order]).drop(BATCH_COLUMN)


# Folder of merged-state snapshots inside a keyed table; the leading "_" keeps it out of batch reads.
SNAPSHOTS = "_snapshots"


def snapshot_state(spark: SparkSession, path: str, keys: list[str], order: list[str | Column]) -> int:
    """Write the table's current state (newest row per key) as a snapshot; return the batch id it covers.

    Reads after a snapshot merge it with the batches written since, so their
    cost follows the live keys plus recent batches instead of the whole
    history. Old batches stay where they are.
    """
    batches = read_batches(spark, path)
    upto = batches.agg(F.max(BATCH_COLUMN)).first()[0]
    state = table_state(spark, path, keys, order, upto=upto)
    # A snapshot of the same cut already written holds the same state: keep it.
    state.write.mode("ignore").parquet(f"{path}/{SNAPSHOTS}/snapshot={upto}")
    return upto


def table_state(
    spark: SparkSession, path: str, keys: list[str], order: list[str | Column], upto: int | None = None
) -> DataFrame:
    """Newest row per key: the latest snapshot, if any, merged with the batches written after it.

    With ``upto``, batches after that id are left out (a consistent cut while
    writers keep adding batches).
    """
    batches = read_batches(spark, path)
    if upto is not None:
        batches = batches.where(F.col(BATCH_COLUMN) <= F.lit(upto))
    try:
        snapshots = spark.read.parquet(f"{path}/{SNAPSHOTS}")
    except AnalysisException:
        return newest_per_key(batches, keys, order)
    latest = snapshots.agg(F.max("snapshot")).first()[0]
    base = snapshots.where(F.col("snapshot") == F.lit(latest)).drop("snapshot")
    recent = batches.where(F.col(BATCH_COLUMN) > F.lit(latest))
    return newest_per_key(base.unionByName(recent), keys, order)


def bind_positions(df: DataFrame, columns: list[str]) -> DataFrame:
    """Bind the positions of untyped tuples to column names (position i gets ``columns[i]``)."""
    if len(columns) != len(df.columns):
        raise ValueError(f"{len(df.columns)} positions but {len(columns)} column names")
    return df.toDF(*columns)
