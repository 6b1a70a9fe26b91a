"""Word tokens and url host names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_tokens(value: Column, keep_empty: bool = True) -> Column:
    """Tokens of a word line, as an array.

    Null gives no tokens; an empty line gives one empty token; a non-empty line
    of spaces only gives none. Otherwise trailing spaces (U+0020) are removed and
    the rest is split at every single space, so leading and inner empty tokens
    count. Tabs and other white space stay inside tokens. With
    ``keep_empty=False`` empty tokens are dropped.
    """
    trimmed = F.rtrim(value)
    tokens = F.when((value != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, F.lit(" "), -1)
    )
    if not keep_empty:
        tokens = F.filter(tokens, lambda t: t != F.lit(""))
    return tokens


def url_host(url: Column) -> Column:
    """Host of a url: text after the first ``://`` up to ``/``, ``?``, ``#`` or ``:``, lower-cased.

    A url without ``://`` has a null host.
    """
    at = F.instr(url, "://")
    # Anchored at the start of the rest, the pattern stops at the first delimiter, however long the url.
    host = F.regexp_extract(F.substr(url, at + F.lit(3)), r"^([^/?#:]*)", 1)
    return F.when(at > 0, F.lower(host))
