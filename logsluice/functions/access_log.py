"""Access-log line parsing as column expressions.

A line is comma-separated text in which a marker may wrap or split fields. The
marker is removed everywhere, then the line is cut at commas into at most
``MAX_FIELDS`` parts, the last part keeping the rest of the line (commas
included). A line is valid exactly when it is non-null and has at least
``MIN_FIELDS`` parts. Fields are taken verbatim: no trimming, quoting or case
change, so a comma inside a url cuts it short.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker that wraps or splits fields of a line.
LINE_MARKER = "<<<!>>>"
# A line is cut into at most this many parts; the last keeps the rest.
MAX_FIELDS = 15
# A valid line has at least this many parts.
MIN_FIELDS = 14
# Zero-based positions of the access-log fields in a line.
ACCESS_LOG_POSITIONS = {
    "houseid": 1,
    "gathertime": 2,
    "srcip": 3,
    "destip": 4,
    "srcport": 5,
    "destport": 6,
    "url": 13,
}


def strip_marker(value: Column) -> Column:
    """Remove every marker in one pass."""
    return F.replace(value, F.lit(LINE_MARKER), F.lit(""))


def split_fields(value: Column) -> Column:
    """Split a marker-free line into at most ``MAX_FIELDS`` parts, keeping empty ones."""
    return F.split(strip_marker(value), F.lit(","), MAX_FIELDS)


def is_valid_line(parts: Column) -> Column:
    """True when the parts come from a non-null line with at least ``MIN_FIELDS`` parts."""
    return F.coalesce(F.size(parts) >= MIN_FIELDS, F.lit(False))


def access_log_fields(parts: Column, valid: Column, invalid_value=None) -> list[Column]:
    """The seven access-log columns; ``invalid_value`` (a literal or null) for invalid lines."""
    out = []
    for name, pos in ACCESS_LOG_POSITIONS.items():
        picked = F.get(parts, pos)
        if invalid_value is None:
            out.append(F.when(valid, picked).alias(name))
        else:
            out.append(F.when(valid, picked).otherwise(F.lit(invalid_value)).alias(name))
    return out
