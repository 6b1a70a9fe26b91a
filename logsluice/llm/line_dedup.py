"""Remove lines that many sites repeat: menus, notices, licence lines.

How widely a line is spread is the number of distinct sites that hold it, not
the number of its copies. Each task sketches the sites of its lines and the
sketches merge, so a line on every page of the web costs one small sketch per
task. The sketch decides clear cases; lines near the threshold get an exact
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsluice.llm.stored import stored

#: Registers of a sketch as a power of two; the relative error is about 1.04 / 2**(LOG_REGISTERS / 2).
LOG_REGISTERS = 8
#: Estimates within this share of the threshold, four standard errors, are counted exactly.
MARGIN = 0.26


def _line_hash(line):
    """Lines are equal if they are so after trimming ASCII white space; a line without text has no hash."""
    plain = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(plain != "", F.xxhash64(plain, F.lit("line")))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines found on at least ``min_sites`` sites, from (line, site)."""
    spread = stored(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - MARGIN)),
        "line_spread",
    )
    clear = spread.filter(F.col("sites") > min_sites * (1 + MARGIN)).select("line")
    near = spread.filter(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    counted = (
        lines.join(near, "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return clear.union(counted.select("line"))


def drop_widespread_lines(
    docs: DataFrame, min_sites: int = 5, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """Take the lines found on at least ``min_sites`` sites out of every document.

    Returns (doc_id, text, n_lines, n_removed). The other lines of a text stay as
    they are, in order, and empty lines always stay. Null texts stay null. Rows
    without a site are cleaned, but count for no site. Rows that repeat an id are
    cleaned alike. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(site_col).alias("site"))
    lines = stored(
        rows.select("doc_id", F.col("site").cast("string").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", "site", _line_hash(F.col("line")).alias("line"))
        .filter("line IS NOT NULL"),
        "lines",
    )
    wide = stored(widespread_lines(lines.filter("site IS NOT NULL").select("line", "site"), min_sites), "wide_lines")
    found = lines.join(wide, "line").groupBy("doc_id").agg(F.collect_set("line").alias("wide"))
    all_lines = F.split("text", "\n")
    kept = F.when(F.col("wide").isNull(), all_lines).otherwise(
        F.filter(all_lines, lambda line: ~F.coalesce(F.array_contains("wide", _line_hash(line)), F.lit(False)))
    )
    # Documents with such lines grow with the corpus, so they are never broadcast.
    return (
        rows.join(stored(found, "documents_with_wide_lines").hint("shuffle_merge"), "doc_id", "left")
        .select("doc_id", F.size(all_lines).alias("before"), kept.alias("kept"), F.col("text").isNull().alias("empty"))
        .select(
            "doc_id",
            F.when(~F.col("empty"), F.array_join("kept", "\n")).alias("text"),
            F.when(F.col("empty"), 0).otherwise(F.col("before")).cast("long").alias("n_lines"),
            F.when(F.col("empty"), 0).otherwise(F.col("before") - F.size("kept")).cast("long").alias("n_removed"),
        )
    )
