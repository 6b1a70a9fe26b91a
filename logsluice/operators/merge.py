"""A keyed table that is merged load by load and knows what each load changed.

Rows are split into parts by a hash of their key. A load compares and rewrites only
the parts that it has keys for; each rewritten part becomes a version of its own,
named by the load. A load that is repeated starts from the versions before it, so it
writes and reports the same again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsluice.operators.keyed import BATCH_COLUMN, read_batches, write_batch

PARTS = 64
INSERTED, REPLACED, UNCHANGED = "inserted", "replaced", "unchanged"


class MergedTable:
    """A table in the folder ``path`` with the columns of ``like``, of which ``keys`` identify a row.

    Keys are never null. Values may be: null equals null and differs from any text.
    """

    def __init__(self, path: str, like: DataFrame, keys: list[str], parts: int = PARTS):
        self.path, self.keys, self.parts = path, keys, parts
        self.spark, self.columns = like.sparkSession, like.columns
        self.values = [name for name in like.columns if name not in keys]
        self.like = like.limit(0).withColumn("change", F.lit("")).withColumn("part", F.lit(0))

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def _stored(self) -> DataFrame:
        return read_batches(self.spark, self.path, like=self.like)

    def rows(self, before: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """The table's rows, as they were before load ``before`` if given, and only of some ``parts``."""
        stored = self._stored()
        versions = stored.select("part", BATCH_COLUMN)
        if before is not None:
            versions = versions.where(F.col(BATCH_COLUMN) < before)
        if parts is not None:
            versions = versions.where(F.col("part").isin(parts))
        # One row per part; as a literal condition it keeps the scan to these folders.
        newest = versions.groupBy("part").agg(F.max(BATCH_COLUMN).alias("load")).collect()
        wanted = [(F.col("part") == row["part"]) & (F.col(BATCH_COLUMN) == row["load"]) for row in newest]
        return stored.where(reduce(Column.__or__, wanted, F.lit(False))).select(*self.columns)

    def merge(self, changes: DataFrame, load: int) -> None:
        """Put ``changes``, one row per key, into the table as load ``load``; rows of other keys stay."""
        changes = changes.select(*self.columns).withColumn("part", self._part()).persist()
        try:
            touched = [row["part"] for row in changes.select("part").distinct().collect()]  # the parts at most
            old = self.rows(load, touched).select(*self.keys, F.struct(*self.values).alias("old"), F.lit(True).alias("known"))
            new = changes.select(*self.keys, F.struct(*self.values).alias("new"), F.lit(True).alias("given"))
            change = F.when(
                F.col("given"),
                F.when(F.col("known").isNull(), INSERTED).when(F.col("old").eqNullSafe(F.col("new")), UNCHANGED).otherwise(REPLACED),
            )
            value = F.when(F.col("given"), F.col("new")).otherwise(F.col("old"))
            merged = old.join(new, self.keys, "full").select(*self.keys, value.alias("value"), change.alias("change"))
            rows = merged.select(*self.keys, "value.*", "change").select(*self.columns, "change")
            # In order of the keys, so that a search by their first columns skips most of a part.
            parted = rows.withColumn("part", self._part()).repartition("part").sortWithinPartitions("part", *self.keys)
            write_batch(parted, self.path, load, ["part"])
        finally:
            changes.unpersist()

    def changes(self) -> DataFrame:
        """Per load, how many keys it inserted, replaced and left unchanged."""
        counts = [F.count_if(F.col("change") == name).alias(name) for name in (INSERTED, REPLACED, UNCHANGED)]
        return self._stored().groupBy(F.col(BATCH_COLUMN).alias("load")).agg(*counts)
