"""A stream of offset ranges that holds every partition of a topic to a limit.

Each micro-batch carries one row per partition: the next range of offsets to read.
The messages themselves are read by Spark from wherever the topic is stored, so
this source plans a handful of numbers and moves no data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader


class _RangeReader(SimpleDataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.partitions, self.limit = json.loads(options["partitions"]), int(options["limit"])

    def initialOffset(self) -> dict:
        return {"step": 0}

    def _ranges(self, step: int) -> list[tuple]:
        ranges = []
        for topic, partition, start, latest in self.partitions:
            begin = start + self.limit * step
            if begin < latest:
                ranges.append((step, topic, partition, begin, min(begin + self.limit, latest)))
        return ranges

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        ranges = self._ranges(start["step"])
        return iter(ranges), {"step": start["step"] + bool(ranges)}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return (row for step in range(start["step"], end["step"]) for row in self._ranges(step))


class OffsetRanges(DataSource):
    """``format("offset_ranges")``: see ``range_stream``."""

    @classmethod
    def name(cls) -> str:
        return "offset_ranges"

    def schema(self) -> str:
        return "step long, topic string, partition int, from_offset long, until_offset long"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _RangeReader(self.options)


def range_stream(spark: SparkSession, starts: DataFrame, limit: int) -> DataFrame:
    """Stream the ranges from ``start`` to ``latest`` of each partition, at most ``limit`` offsets of each per batch.

    ``starts`` is (topic, partition, start, latest), one row per partition. Ranges of
    the same ``step`` (from 0) belong to one batch; a partition that is read to its end
    has no further rows.
    """
    spark.dataSource.register(OffsetRanges)
    partitions = [list(row) for row in starts.select("topic", "partition", "start", "latest").collect()]
    return spark.readStream.format(OffsetRanges.name()).options(partitions=json.dumps(partitions), limit=limit).load()
