"""Strict text-to-number conversion.

Spark's cast accepts padded text such as ``" 3"``; ids here must be an
optional sign and ASCII digits only, within the range of their type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"


def strict_int_text(text: Column) -> Column:
    """True when the text is a sign and digits only."""
    return F.coalesce(text.rlike(STRICT_INT_PATTERN), F.lit(False))


def strict_int(text: Column, kind: str = "int") -> Column:
    """The text as an int (or a ``long``), or null when it is not strict integer text or overflows."""
    return F.when(strict_int_text(text), text.try_cast(kind))
