"""Replay-stable message ids.

The id of a message is the lower-case hex MD5 of ``topic|group|partition``
followed by ``|`` and the offset zero-padded to 20 digits. The hash prefix
spreads partitions over a key space; the padding makes text order equal offset
order within a partition, so a row-key range holds one partition in order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the zero-padded offset in an id.
OFFSET_DIGITS = 20


def pad_offset(offset: Column) -> Column:
    """Zero-pad an offset to 20 digits."""
    return F.format_string(f"%0{OFFSET_DIGITS}d", offset.cast("long"))


def message_id(topic: Column, group: str | Column, partition: Column, offset: Column) -> Column:
    """``md5(topic|group|partition) + '|' + pad_offset(offset)``."""
    group_col = group if isinstance(group, Column) else F.lit(group)
    prefix = F.md5(F.concat(topic, F.lit("|"), group_col, F.lit("|"), partition.cast("string")))
    return F.concat(prefix, F.lit("|"), pad_offset(offset))
