"""Exact deduplication that takes frequent texts out before the shuffle.

A text copied into a large part of the corpus would put all its rows into one
task. Frequent digests are therefore found first, by a Misra-Gries pass that
keeps a bounded number of counters. Their exact counts and winners are computed
with partial aggregation and broadcast, so their rows never move. The remaining
digests, none of which is frequent, are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsluice.llm.stored import ROW, numbered, stored

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"

#: The same result in DuckDB.
EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), winners AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM digests
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM winners
"""


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, digest): code points and SHA-256 of each text without white space."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.char_length(text).alias("size"),
        F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias("digest"),
    )


def frequent_digests(table: DataFrame, counters: int) -> DataFrame:
    """The digests of more than one row in ``counters``, and perhaps some others."""
    # The counters compare binary values by identity, so they are given text.
    found = table.select(F.hex("digest").alias("digest")).freqItems(["digest"], 1 / counters)
    return found.select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest"))


def exact_copies(
    docs: DataFrame, counters: int = 2000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts that differ in ASCII white space only and name the row that stays.

    Returns (doc_id, keep_id, group_size, kept, text_sha256), one row per row of
    ``docs``. The longest original text stays; the smallest id breaks ties, and a
    null id comes last. Null texts count as empty. Rows that repeat an id belong
    to one document: if it stays, all of them are marked as kept. ``counters``
    bounds the frequent digests: a digest of more than one row in ``counters`` is
    sure to be among them. Other columns are not read.
    """
    table = stored(text_digests(docs, id_col, text_col), "digests")
    frequent = frequent_digests(table, counters)
    best = F.min_by("doc_id", F.struct(-F.col("size"), F.col("doc_id").isNull(), "doc_id"))
    winners = stored(
        table.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest")
        .agg(best.alias("keep_id"), F.count("*").alias("group_size")),
        "frequent_digests",
    )
    copies = table.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = table.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest", "doc_id", "size", best.over(group).alias("keep_id"), F.count("*").over(group).alias("group_size")
    )
    return copies.unionByName(others).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of :func:`exact_copies`, also where ids repeat or are null."""
    rows = numbered(docs)
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(ROW).alias("row"))
    copies = exact_copies(rows.select(row.alias("doc_id"), F.col(text_col).alias("text")))
    dropped = copies.filter(~F.col("kept")).select(F.col("doc_id.row").alias(ROW))
    return rows.join(dropped, ROW, "left_anti").select(*docs.columns)
