"""Shards that follow a Hilbert curve through the metadata of their rows.

Each metadata column is quantised into equally filled levels, so a row becomes a
cell of a grid with one dimension per column. The Hilbert curve visits all cells
and always steps to a neighbour. Cutting the rows, in the order of the curve, into
runs gives files whose rows lie close together in every dimension at once: a
reader that filters on any of the columns skips most files by their minima and
maxima.
"""

from __future__ import annotations

import os.path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsluice.llm.ordering import in_order
from logsluice.llm.stored import free_name

#: Each dimension has 2**BITS levels.
BITS = 5
#: Bytes behind the common start of all strings that decide on their level.
BYTES = 7


def curve_steps(dimensions: int) -> list[int]:
    """How the curve runs through the corners of a cube, for every way it can be turned.

    A turn is given by the corner where the curve enters the cube and the direction
    in which it leaves. Entry ``turn * 2**dimensions + corner`` holds the corner's
    place along the curve, above 16 bits for the turn of the smaller cube there.
    """
    n, corners = dimensions, 1 << dimensions

    def rotate(bits: int, by: int) -> int:
        by %= n
        return (bits << by | bits >> (n - by)) & (corners - 1)

    def gray(k: int) -> int:
        return k ^ k >> 1

    places = {gray(k): k for k in range(corners)}
    steps = []
    for turn in range(corners * n):
        entry, axis = divmod(turn, n)
        for corner in range(corners):
            place = places[rotate(corner ^ entry, -(axis + 1))]
            inner_entry = gray((place - 1) // 2 * 2) if place else 0
            odd = place if place % 2 else place - 1
            inner_axis = (~odd & odd + 1).bit_length() - 1 if place else 0  # trailing ones
            turned = (entry ^ rotate(inner_entry, axis + 1)) * n + (axis + inner_axis + 1) % n
            steps.append(place << 16 | turned)
    return steps


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place of a grid cell along the curve; each coordinate is an int below 2**bits."""
    n = len(cells)

    def corner(level: int) -> Column:
        return sum((F.shiftright(cell, level).bitwiseAND(F.lit(1)) * (1 << k) for k, cell in enumerate(cells)), F.lit(0))

    def enter(at: Column, corner: Column) -> Column:
        step = F.get(F.lit(curve_steps(n)), at["turn"] * (1 << n) + corner)
        index = at["index"] * (1 << n) + F.shiftright(step, 16)
        return F.struct(index.alias("index"), step.bitwiseAND(F.lit(0xFFFF)).alias("turn"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("turn"))
    return F.aggregate(F.array(*map(corner, reversed(range(bits)))), start, enter, lambda at: at["index"])


def levels(table: DataFrame, columns: list[str], bits: int = BITS) -> list[Column]:
    """For each column, the level from 0 to 2**bits - 1 of a row's value; nulls are on level 0.

    Levels rise with the values and hold about equally many rows, unless single values
    fill several. Strings are told apart by their first bytes after what all have in
    common. Columns hold text, numbers or timestamps.
    """
    names = [F.col(f"`{name}`") for name in columns]
    texts = [isinstance(table.schema[name].dataType, T.StringType) for name in columns]
    ends = table.agg(*[F.struct(F.min(c), F.max(c)) for c, text in zip(names, texts) if text] or [F.lit(0)]).first()
    shared = iter(len(os.path.commonprefix([low or "", high or ""])) for low, high in (ends if any(texts) else ()))

    def number(column: Column, text: bool) -> Column:
        if not text:
            return column.cast("double")
        rest = F.hex(F.substring(column, next(shared) + 1, BYTES))
        return F.conv(F.rpad(F.substring(rest, 1, 2 * BYTES), 2 * BYTES, "0"), 16, 10).cast("long")

    numbers = [number(column, text) for column, text in zip(names, texts)]
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    found = table.agg(*[F.percentile_approx(x, shares, 1000) for x in numbers]).first()
    return [
        sum((F.coalesce(x > bound, F.lit(False)).cast("int") for bound in bounds or []), F.lit(0))
        for x, bounds in zip(numbers, found)
    ]


def curve_shards(
    table: DataFrame, columns: list[str], shards: int = 16, id_col: str = "doc_id", bits: int = BITS
) -> DataFrame:
    """``table`` with the shard of each row and its place there from 0 as columns ``shard`` and ``slot``.

    Shards are runs along a Hilbert curve through ``columns`` and their numbers of
    rows differ by one at most. Rows of the same cell are ordered by ``id_col``. Null
    values, null ids and repeated rows are placed like others; columns that are
    already named ``shard`` or ``slot`` are replaced.
    """
    table = table.drop("shard", "slot")
    curve, place = free_name(table, "curve"), free_name(table, "place")
    cells = [free_name(table, f"cell{k}") for k in range(len(columns))]
    rows = table.withColumns(dict(zip(cells, levels(table, columns, bits))))
    rows = rows.withColumn(curve, hilbert_index([F.col(cell) for cell in cells], bits)).drop(*cells)
    ordered = in_order(rows, [F.col(curve), F.col(f"`{id_col}`")], place).drop(curve)
    total = ordered.count()
    shard = F.expr(f"`{place}` * {shards} div {max(total, 1)}")
    slot = F.expr(f"`{place}` - (shard * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard.cast("int")).withColumn("slot", slot).drop(place)


def write_shards(
    table: DataFrame, folder: str, columns: list[str], shards: int = 16, id_col: str = "doc_id"
) -> None:
    """Write :func:`curve_shards` of ``table`` as Parquet with one folder per shard, each in the order of the curve."""
    placed = curve_shards(table, columns, shards, id_col)
    # The rows already lie in order, so each task writes to few shards.
    placed.sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(folder)
