"""Streaming jobs over three micro-batches give the same result as the SQL over the whole table.

The stored tables are copied into a landing folder as three files each, in
their stored row order (so repeated deliveries arrive in later files), and
every job reads one file per micro-batch.
"""

import os

import pyarrow.parquet as pq
import pytest

from logsluice.config import new_run_dir
from logsluice.plans import doc_collections, ingest_jobs, word_counts
from tests.oracle import assert_same

SPLIT = ["word_messages", "access_messages", "order_messages", "doc_requests"]
WHOLE = ["consumer_offsets", "topic_bounds"]


@pytest.fixture(scope="module")
def landing(spark, sf001):
    folder = f"{new_run_dir(spark, 'test_landing')}"
    os.makedirs(folder, exist_ok=True)
    for name in SPLIT:
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        step = -(-table.num_rows // 3)
        for i in range(3):
            path = os.path.join(folder, f"{name}-{i}.parquet")
            pq.write_table(table.slice(i * step, step), path)
            # The last file lands first, so lower offsets arrive after higher ones.
            os.utime(path, (1_700_000_000 - i, 1_700_000_000 - i))
    for name in WHOLE:
        pq.write_table(pq.read_table(os.path.join(sf001, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize(
    "job,sql",
    [
        (word_counts.batch_word_count, word_counts.BATCH_WORD_COUNT_SQL),
        (word_counts.running_word_totals, word_counts.RUNNING_WORD_TOTALS_SQL),
        (ingest_jobs.access_log_relay, ingest_jobs.ACCESS_LOG_RELAY_SQL),
        (ingest_jobs.access_log_wide_ingest, ingest_jobs.ACCESS_LOG_WIDE_INGEST_SQL),
        (ingest_jobs.order_pair_upsert, ingest_jobs.ORDER_PAIR_UPSERT_SQL),
        (ingest_jobs.order_pair_transactional_load, ingest_jobs.ORDER_PAIR_TRANSACTIONAL_LOAD_SQL),
        (doc_collections.stream_doc_upsert, doc_collections.STREAM_DOC_UPSERT_SQL),
        (doc_collections.stream_doc_meta, doc_collections.STREAM_DOC_META_SQL),
        (ingest_jobs.checkpointed_batch_counts, ingest_jobs.CHECKPOINTED_BATCH_COUNTS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_three_batches_equal_whole_table(spark, sf001, landing, job, sql):
    assert_same(job(spark, landing, max_files_per_trigger=1), sf001, sql)
