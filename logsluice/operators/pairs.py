"""``name,id`` pair messages.

A value is split at commas after dropping trailing empty parts; part 0 is the
name and part 1 the id, further parts are ignored. A null value or fewer than
two parts is malformed. In the strict form the id must also be an optional
sign and ASCII digits within the 32-bit signed range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsluice.functions.numbers import strict_int


def split_pair(messages: DataFrame) -> DataFrame:
    """Add ``name``, ``id_text`` and ``pair_ok`` (null-safe) to each message."""
    parts = F.split(F.regexp_replace(F.col("value"), r",+\z", ""), ",", -1)
    return (
        messages.withColumn("_pp", parts)
        .withColumn("pair_ok", F.coalesce(F.size("_pp") >= 2, F.lit(False)))
        .withColumn("name", F.when(F.col("pair_ok"), F.get(F.col("_pp"), 0)))
        .withColumn("id_text", F.when(F.col("pair_ok"), F.get(F.col("_pp"), 1)))
        .drop("_pp")
    )


def strict_pairs(messages: DataFrame) -> DataFrame:
    """Pairs with an integer ``id``; ``reason`` says why a message is quarantined (null when loaded)."""
    p = split_pair(messages).withColumn("id", strict_int(F.col("id_text")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("pair_ok"), F.lit("too_few_parts"))
        .when(F.col("id").isNull(), F.lit("bad_id"))
    )
    return p.withColumn("reason", reason)


def text_pairs(messages: DataFrame) -> DataFrame:
    """Pairs with the id kept as text; ``reason`` says why a message is quarantined."""
    p = split_pair(messages)
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(~F.col("pair_ok"), F.lit("too_few_parts"))
    return p.withColumn("reason", reason)
