"""Access-log messages parsed into rows, relay lines, wide rows and documents.

Every form is one ``select`` of column expressions over the message table, so
parsing runs inside whole-stage codegen with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsluice.functions.access_log import ACCESS_LOG_POSITIONS, access_log_fields, is_valid_line, split_fields
from logsluice.functions.ids import message_id
from logsluice.schemas import ACCESS_LOG_COLUMNS

ENVELOPE_KEY = ["topic", "partition", "offset"]


def with_parts(messages: DataFrame) -> DataFrame:
    """Add ``_parts`` (the split line) and ``valid`` to each message."""
    return messages.withColumn("_parts", split_fields(F.col("value"))).withColumn(
        "valid", is_valid_line(F.col("_parts"))
    )


def parse_access_log(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelope columns (or ``keep``), ``valid`` and the seven log fields (null for invalid lines)."""
    cols = keep if keep is not None else [c for c in messages.columns]
    parsed = with_parts(messages)
    return parsed.select(*cols, "valid", *access_log_fields(F.col("_parts"), F.col("valid")))


def valid_access_log(messages: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Only valid lines, with the named log fields (all seven by default)."""
    wanted = fields or ACCESS_LOG_COLUMNS
    parsed = with_parts(messages).where(F.col("valid"))
    extra = keep if keep is not None else [c for c in messages.columns if c != "value"]
    return parsed.select(*extra, *[F.get(F.col("_parts"), ACCESS_LOG_POSITIONS[n]).alias(n) for n in wanted])


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Every message parsed, with the reason an invalid line was refused.

    ``reason`` is null for a valid line, ``null_value`` for a null value and
    ``too_few_fields`` otherwise.
    """
    parsed = with_parts(messages)
    reason = (
        F.when(F.col("valid"), F.lit(None).cast("string"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .otherwise(F.lit("too_few_fields"))
    )
    return parsed.select(
        *ENVELOPE_KEY, "valid", reason.alias("reason"), *access_log_fields(F.col("_parts"), F.col("valid"))
    )


def relay_lines(messages: DataFrame, group: str) -> DataFrame:
    """Compact relay line of each valid message, keyed by its replay-stable id.

    The value is ``houseid|gathertime|srcip:srcport|destip:destport|url``;
    invalid lines are dropped.
    """
    v = valid_access_log(messages, keep=ENVELOPE_KEY)
    value = F.concat(
        F.col("houseid"), F.lit("|"), F.col("gathertime"), F.lit("|"),
        F.col("srcip"), F.lit(":"), F.col("srcport"), F.lit("|"),
        F.col("destip"), F.lit(":"), F.col("destport"), F.lit("|"), F.col("url"),
    )
    return v.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        message_id(F.col("topic"), group, F.col("partition"), F.col("offset")).alias("key"),
        value.alias("value"),
    )


def wide_rows(messages: DataFrame, group: str, with_position: bool = True) -> DataFrame:
    """Wide-table rows: row key, position cells, parse flag and log cells.

    An invalid line is kept with flag ``"0"``, its position and no log cells
    (nulls, which read back as missing). ``part`` and ``offset`` are always
    decimal text. Without position cells, topic, part and offset are null.
    """
    parsed = with_parts(messages)
    valid = F.col("valid")
    pos_cols = (
        [F.col("topic"), F.col("partition").cast("string").alias("part"), F.col("offset").cast("string").alias("offset")]
        if with_position
        else [F.lit(None).cast("string").alias(c) for c in ("topic", "part", "offset")]
    )
    fields = access_log_fields(F.col("_parts"), valid)
    fields = [f if n != "destport" else F.when(valid, F.get(F.col("_parts"), 6)).alias("desport")
              for f, n in zip(fields, ACCESS_LOG_COLUMNS)]
    return parsed.select(
        message_id(F.col("topic"), group, F.col("partition"), F.col("offset")).alias("rowkey"),
        *pos_cols,
        F.when(valid, F.lit("1")).otherwise(F.lit("0")).alias("ifParseNormal"),
        *fields,
        F.struct(F.col("partition"), F.col("offset")).alias("_seq"),
    )


def log_documents(messages_with_range: DataFrame, group: str) -> DataFrame:
    """Log documents: id, position, batch range (from, cnt), parse flag and log fields.

    Invalid lines are kept with flag 0 and ``"-1"`` in all seven log fields.
    ``messages_with_range`` carries ``from`` and ``cnt`` of its partition's range.
    """
    parsed = with_parts(messages_with_range)
    return parsed.select(
        message_id(F.col("topic"), group, F.col("partition"), F.col("offset")).alias("id"),
        "topic",
        "partition",
        F.col("from").cast("long").alias("from"),
        "offset",
        F.col("cnt").cast("long").alias("cnt"),
        F.col("valid").cast("int").alias("ifParseNormal"),
        *access_log_fields(F.col("_parts"), F.col("valid"), invalid_value="-1"),
    )


def document_maps(documents: DataFrame) -> DataFrame:
    """Log documents as field maps with the map form's names ``part`` and ``desport``."""
    names = [
        ("id", "id"), ("topic", "topic"), ("part", "partition"), ("from", "from"), ("offset", "offset"),
        ("cnt", "cnt"), ("ifParseNormal", "ifParseNormal"), ("houseid", "houseid"),
        ("gathertime", "gathertime"), ("srcip", "srcip"), ("destip", "destip"), ("srcport", "srcport"),
        ("desport", "destport"), ("url", "url"),
    ]
    entries = []
    for key, col in names:
        entries += [F.lit(key), F.col(col).cast("string")]
    return documents.select("id", F.create_map(*entries).alias("doc"))


def batch_ranges(batch: DataFrame) -> DataFrame:
    """Offset range of each partition in one batch: from, until (exclusive), cnt = until - from."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from"),
        (F.max("offset") + 1).alias("until"),
    ).withColumn("cnt", F.col("until") - F.col("from"))


def attach_batch_range(batch: DataFrame) -> DataFrame:
    """Add ``from`` and ``cnt`` of the message's partition range in this batch.

    The range table has one row per topic partition of the batch, so it is
    broadcast.
    """
    ranges = batch_ranges(batch).select("topic", "partition", "from", "cnt")
    return batch.join(F.broadcast(ranges), ["topic", "partition"])
