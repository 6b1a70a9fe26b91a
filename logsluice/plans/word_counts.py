"""Word counts on the word topic: per batch window, sliding, running totals, watermarked, top words.

The streaming jobs read the topic as a stream and keep their progress (and,
for the stateful ones, their state) in a checkpoint, so a stopped job resumes
without losing or repeating a message.

A streaming job called again with the same ``target`` folder goes on from its
checkpoint there; without one, it starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.operators import words as W
from logsluice.operators.keyed import newest_per_key, read_batches, write_batch
from logsluice.plans.common import WORD_TABLE
from logsluice.schemas import ENVELOPE
from logsluice.sources.streams import message_stream
from logsluice.sources.tables import MESSAGE_KEY, read_messages
from logsluice.streaming.runner import CommitLog, drain, positioned_ingest

WORD_GROUP = "wordcount"
# Batch interval of the per-batch count, in seconds.
BATCH_SECONDS = 2
# Sliding window: ten minutes, updated every two seconds.
SLIDE_SECONDS = 2
WINDOW_SECONDS = 600
# State store that keeps large state on local disk and checkpoints it.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

WORD_TOKENS_SQL = """
WITH m AS (SELECT DISTINCT * FROM word_messages WHERE value IS NOT NULL)
SELECT "timestamp" AT TIME ZONE 'UTC' AS ts,
       unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM m
"""

BATCH_WORD_COUNT_SQL = f"""
WITH t AS ({WORD_TOKENS_SQL}),
b AS (SELECT CAST(floor(epoch_us(ts) / 2000000) AS BIGINT) * 2000000 AS s, word FROM t)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 2000000) AS window_end, word, count(*) AS count
FROM b GROUP BY ALL
"""

RUNNING_WORD_TOTALS_SQL = f"""
WITH t AS ({WORD_TOKENS_SQL}) SELECT word, count(*) AS count FROM t GROUP BY ALL
"""

TOP_WORDS_PER_HOUR_SQL = f"""
WITH t AS ({WORD_TOKENS_SQL}),
c AS (SELECT date_trunc('hour', ts) AS hour, word, count(*) AS count FROM t WHERE word <> '' GROUP BY ALL),
r AS (SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY count DESC, encode(word)) AS INT) AS rank, word, count FROM c)
SELECT * FROM r WHERE rank <= 10
"""

SLIDING_WORD_COUNT_SQL = f"""
WITH t AS ({WORD_TOKENS_SQL}),
p AS (SELECT CAST(floor(epoch_us(ts) / 2000000) AS BIGINT) AS pane, word, count(*) AS n FROM t GROUP BY ALL),
w AS (SELECT unnest(range(pane - 299, pane + 1)) AS s, word, n FROM p)
SELECT make_timestamp(s * 2000000) AS window_start, make_timestamp(s * 2000000 + 600000000) AS window_end,
       word, sum(n)::BIGINT AS count
FROM w GROUP BY ALL
"""


def _no_messages(spark: SparkSession) -> DataFrame:
    """An empty batch of messages: writers applied to it give the shape of what they write."""
    return spark.createDataFrame([], ENVELOPE)


def _word_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return message_stream(spark, root, WORD_TABLE, max_files_per_trigger=max_files_per_trigger)


def batch_word_count(
    spark: SparkSession,
    root: str,
    interval_seconds: int = BATCH_SECONDS,
    max_files_per_trigger: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Word counts of each two-second batch window of message time, read as a stream.

    Every micro-batch counts its own words per window and writes them as its
    own batch; a window's count is the sum over the micro-batches that held
    its messages (late messages land in later micro-batches).
    """
    run = target or new_run_dir(spark, "batch_word_count")
    commits = CommitLog(spark, f"{run}/commits")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = W.tumbling_counts(W.words(batch), interval_seconds)
        write_batch(counts, f"{run}/counts", batch_id)

    stream = _word_stream(spark, root, max_files_per_trigger)
    positioned_ingest(spark, stream, WORD_GROUP, f"{run}/checkpoint", commits, write)
    return (
        read_batches(spark, f"{run}/counts", like=W.tumbling_counts(W.words(_no_messages(spark)), interval_seconds))
        .groupBy("window_start", "window_end", "word")
        .agg(F.sum("count").alias("count"))
    )


def running_word_totals(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, target: str | None = None
) -> DataFrame:
    """Running total of every word since the stream started, kept in checkpointed state.

    Repeated deliveries are dropped by the stream's own deduplication state;
    totals are upserted into a keyed table after every batch.
    """
    run = target or new_run_dir(spark, "running_word_totals")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    totals = W.word_totals(W.words(_word_stream(spark, root, max_files_per_trigger).dropDuplicates(MESSAGE_KEY)))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{run}/totals", batch_id)

    drain(totals.writeStream.outputMode("update").foreachBatch(write), f"{run}/checkpoint")
    like = W.word_totals(W.words(_no_messages(spark)))
    return newest_per_key(read_batches(spark, f"{run}/totals", like=like), ["word"], ["batch_id"]).select("word", "count")


def sliding_word_count(
    spark: SparkSession,
    root: str,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    max_files_per_trigger: int | None = None,
    state_retention: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Word counts over the last ten minutes, every two seconds.

    The stream's checkpointed state tells repeated deliveries apart, so each
    message counts in one batch. A batch stores what it adds to each pane (one
    pane per slide); windows are then summed from panes (see
    ``operators.words``), listing only windows where a word's count is positive.
    By default every message counts, however late, and the state keeps every
    message key. With ``state_retention`` (such as ``"1 day"``) the stream runs
    under that watermark: keys behind it are evicted, and messages arriving later
    than it are dropped.
    """
    run = target or new_run_dir(spark, "sliding_word_count")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = _word_stream(spark, root, max_files_per_trigger)
    if state_retention:
        stream = stream.withWatermark("timestamp", state_retention).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    else:
        stream = stream.dropDuplicates(MESSAGE_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(W.pane_counts(W.words(batch), slide_seconds), f"{run}/panes", batch_id)

    drain(stream.writeStream.foreachBatch(write), f"{run}/checkpoint/{WORD_GROUP}")
    like = W.pane_counts(W.words(_no_messages(spark)), slide_seconds)
    stored = read_batches(spark, f"{run}/panes", like=like)
    return W.sliding_from_panes(stored.select("pane", "word", "count"), window_seconds, slide_seconds)


def watermarked_word_count(
    spark: SparkSession, root: str, window: str = "1 minute", delay: str = "10 minutes", target: str | None = None
) -> DataFrame:
    """Word counts per event-time window, dropping messages that arrive behind the watermark.

    Windows are emitted once the watermark (newest message time seen minus
    ``delay``) passes their end, and written to a file sink with exactly-once
    commits; messages older than the watermark when they arrive are dropped.
    """
    run = target or new_run_dir(spark, "watermarked_word_count")
    stream = _word_stream(spark, root).withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    counts = (
        W.words(stream)
        .groupBy(F.window("timestamp", window), "word")
        .agg(F.count("*").alias("count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "count")
    )
    drain(counts.writeStream.outputMode("append").format("parquet").option("path", f"{run}/counts"), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/counts")


def top_words_per_hour(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most frequent words of each hour (empty tokens dropped)."""
    msgs = read_messages(spark, root, [WORD_TABLE], columns=["timestamp", "value"])
    return W.top_words_per_hour(W.words(msgs, keep_empty=False), k)
