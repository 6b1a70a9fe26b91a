"""Streaming jobs over topics with no messages return empty results instead of failing."""

import os

import pyarrow.parquet as pq
import pytest

from logsluice.config import new_run_dir
from logsluice.plans import doc_collections, ingest_jobs, word_counts

EMPTIED = ["access_messages", "word_messages", "order_messages", "doc_requests"]
KEPT = ["consumer_offsets", "topic_bounds"]


@pytest.fixture(scope="module")
def empty_root(spark, sf001):
    folder = new_run_dir(spark, "test_empty_root")
    os.makedirs(folder, exist_ok=True)
    for name in EMPTIED:
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(folder, f"{name}.parquet"))
    for name in KEPT:
        pq.write_table(pq.read_table(os.path.join(sf001, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize(
    "job",
    [
        ingest_jobs.access_log_relay,
        ingest_jobs.access_log_relay_batches,
        ingest_jobs.access_log_wide_ingest,
        ingest_jobs.access_log_doc_ingest,
        ingest_jobs.access_log_map_ingest,
        ingest_jobs.order_pair_upsert,
        ingest_jobs.order_pair_transactional_load,
        ingest_jobs.order_pair_batched_load,
        ingest_jobs.checkpointed_batch_counts,
        word_counts.batch_word_count,
        word_counts.running_word_totals,
        word_counts.sliding_word_count,
        doc_collections.stream_doc_append,
        doc_collections.stream_doc_upsert,
        doc_collections.stream_doc_json,
        doc_collections.stream_doc_route,
        doc_collections.stream_doc_meta,
    ],
    ids=lambda f: f.__name__,
)
def test_empty_topic_gives_empty_result(spark, empty_root, job):
    assert job(spark, empty_root).count() == 0


def test_keyed_batch_writers_on_empty_tables(spark, empty_root, sf001):
    from logsluice.plans import store_tables

    folder = empty_root
    for name in ["company_records"]:
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(folder, f"{name}.parquet"))
    assert store_tables.company_table_upsert(spark, folder).count() == 0
    assert store_tables.positional_table_upsert(spark, folder).count() == 0
    assert doc_collections.doc_upsert(spark, folder).count() == 0
