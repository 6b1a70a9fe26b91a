"""Places of rows in a global order, without bringing all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsluice.llm.stored import free_name, stored


def in_order(table: DataFrame, keys: list[Column], place: str = "place") -> DataFrame:
    """``table``, stored in the order of ``keys``, with each row's place in it from 0 as column ``place``.

    Rows are dealt out by ranges of the keys and numbered within each range; one row
    per range then tells how many rows precede it. Keys that hardly repeat keep the
    ranges even. Rows with equal keys come in any order.
    """
    local, part, begin = (free_name(table, name) for name in ("local", "part", "begin"))
    numbered = table.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        local, F.monotonically_increasing_id()
    )
    # The id holds the number of the range above 33 bits for the row.
    rows = stored(numbered, "in_order").withColumn(part, F.shiftright(local, 33))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy(part).count().select(part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(begin))
    row = F.col(local).bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(begins), part).withColumn(place, F.col(begin) + row).drop(local, part, begin)
