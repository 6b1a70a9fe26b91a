"""Where consumer groups stand: a table that every run reads at its start and adds to after its writes.

Checkpoints belong to one streaming query. Positions belong to the group, so a new
job goes on where the last one stopped, whatever checkpoint it has.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.operators.keyed import read_batches, write_batch
from logsluice.operators.offsets import PARTITION_KEY


class GroupPositions:
    """Committed positions in the folder ``path``: the next offset to read, per group, topic and partition.

    Every commit has a number that rises from run to run. Committing under the same
    number again replaces the first commit, so a run repeated after a stop leaves one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.like = spark.createDataFrame([], "group_id string, topic string, partition int, offset long, batch_time timestamp, from_offset long")

    def commit(self, positions: DataFrame, group: str, run: int) -> None:
        """Store ``positions`` (topic, partition, offset) of ``group`` as commit ``run``.

        A column ``from_offset``, where the run began to read, is stored too if there is one.
        """
        began = F.col("from_offset") if "from_offset" in positions.columns else F.lit(None)
        rows = positions.select(
            F.lit(group).alias("group_id"),
            "topic",
            F.col("partition").cast("int"),
            F.col("offset").cast("long"),
            F.current_timestamp().alias("batch_time"),
            began.cast("long").alias("from_offset"),
        )
        write_batch(rows, self.path, run)

    def commit_ranges(self, ranges: list[tuple], group: str, run: int) -> None:
        """Store the ranges (topic, partition, from_offset, until_offset) that ``run`` has read, one per partition."""
        # An Arrow table stays in the plan, so that a small commit needs no Python worker.
        table = pa.table(dict(zip([*PARTITION_KEY, "from_offset", "offset"], map(list, zip(*ranges)))))
        self.commit(self.spark.createDataFrame(table).coalesce(1), group, run)

    def ranges(self, group: str) -> DataFrame:
        """(batch_id, topic, partition, from_offset, until_offset) of the group's commits that hold a range."""
        commits = read_batches(self.spark, self.path, like=self.like).where(F.col("group_id") == F.lit(group))
        return commits.where("from_offset IS NOT NULL").select(
            "batch_id", *PARTITION_KEY, "from_offset", F.col("offset").alias("until_offset")
        )

    def before(self, group: str, run: int | None = None) -> DataFrame:
        """(topic, partition, stored): the newest position of each partition, of commits before ``run`` if given."""
        commits = read_batches(self.spark, self.path, like=self.like).where(F.col("group_id") == F.lit(group))
        if run is not None:
            commits = commits.where(F.col("batch_id") < run)
        newest = F.max_by("offset", F.struct("batch_id", "offset"))
        return commits.groupBy(*PARTITION_KEY).agg(newest.alias("stored"))

    def last(self) -> int:
        """Number of the newest commit of any group, or -1."""
        newest = read_batches(self.spark, self.path, like=self.like).agg(F.max("batch_id")).first()[0]
        return -1 if newest is None else newest
