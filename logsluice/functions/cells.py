"""Codecs for the byte cells of a wide-column table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell_text(value: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD (never throws)."""
    return F.make_valid_utf8(value.cast("string"))


def _big_endian_signed(value: Column, width: int) -> Column:
    """A 4- or 8-byte big-endian signed integer as a long, via its hex spelling."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("decimal(21,0)")
    limit = F.lit(str(2 ** (8 * width))).cast("decimal(21,0)")
    half = F.lit(str(2 ** (8 * width - 1))).cast("decimal(21,0)")
    return F.when(unsigned >= half, unsigned - limit).otherwise(unsigned).cast("long")


def cell_int_text(value: Column, width: int) -> Column:
    """Text of a numeric cell: decimal text as is; a binary integer of ``width`` bytes decoded.

    A cell that is not decimal text but has exactly ``width`` bytes is a
    big-endian signed integer and becomes its decimal text; anything else is
    decoded as UTF-8 text.
    """
    text = cell_text(value)
    is_decimal = F.coalesce(text.rlike(r"^-?[0-9]+\z"), F.lit(False))
    binary_int = (~is_decimal) & (F.octet_length(value) == F.lit(width))
    return F.when(binary_int, _big_endian_signed(value, width).cast("string")).otherwise(text)
