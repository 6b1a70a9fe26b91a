"""Loading a landing folder again and again: each call reads the files that came since the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.operators.access_log import valid_access_log
from logsluice.operators.keyed import BATCH_COLUMN, read_batches, write_batch
from logsluice.plans.common import ACCESS_TABLE
from logsluice.schemas import ACCESS_LOG_COLUMNS
from logsluice.sources.streams import message_stream
from logsluice.sources.tables import MESSAGE_KEY
from logsluice.streaming.runner import CommitLog, positioned_ingest

LINES = "topic string, partition int, offset long, run int, " + ", ".join(f"{name} string" for name in ACCESS_LOG_COLUMNS)


def load_new_files(spark: SparkSession, folder: str, target: str, max_files_per_trigger: int | None = None) -> int:
    """Load valid access-log lines of the files in ``folder`` that no earlier call on ``target`` has read.

    Files are found as ``access_messages.parquet`` and ``access_messages-*.parquet``.
    A message is stored once, also if a later file repeats it. Returns the number of
    this call, from 1, which its rows carry as ``run``. A call that broke off is made
    good by the next one.
    """
    calls = read_batches(spark, f"{target}/calls", like=spark.createDataFrame([], "started timestamp"))
    run = (calls.agg(F.max(BATCH_COLUMN)).first()[0] or 0) + 1
    write_batch(spark.range(1).select(F.current_timestamp().alias("started")), f"{target}/calls", run)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = valid_access_log(batch, keep=MESSAGE_KEY).withColumn("run", F.lit(run))
        write_batch(lines, f"{target}/lines", batch_id)

    stream = message_stream(spark, folder, ACCESS_TABLE, max_files_per_trigger=max_files_per_trigger)
    positioned_ingest(spark, stream, "file-load", f"{target}/checkpoint", CommitLog(spark, f"{target}/commits"), write)
    return run


def stored_lines(spark: SparkSession, target: str) -> DataFrame:
    """All lines in ``target``, with the call that stored each."""
    return read_batches(spark, f"{target}/lines", like=spark.createDataFrame([], LINES)).drop(BATCH_COLUMN)
