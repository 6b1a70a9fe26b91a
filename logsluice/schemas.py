"""Schemas the library standardises on."""

from pyspark.sql import types as T

# A message as a broker hands it out: topic, partition and offset name it.
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Committed consumer positions: ``offset`` is the next offset to read.
OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Broker bounds: oldest retained offset and next offset to be written.
BOUNDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("earliest", T.LongType()),
        T.StructField("latest", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

# Document write requests to a search store.
DOC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("collection", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("ttl", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Access-log columns, all text, as parsed from a line.
ACCESS_LOG_COLUMNS = ["houseid", "gathertime", "srcip", "destip", "srcport", "destport", "url"]

# Wide-row columns of the stored log table (the map and wide forms say
# ``part`` and ``desport`` where the row form says ``partition`` and ``destport``).
WIDE_ROW_COLUMNS = [
    "rowkey", "topic", "part", "offset", "ifParseNormal",
    "houseid", "gathertime", "srcip", "destip", "srcport", "desport", "url",
]
