"""Jobs compared with the SQL beside their code, run by DuckDB over the same stored tables."""

import pytest

from logsluice.plans import (
    compaction_jobs,
    doc_collections,
    group_jobs,
    ingest_jobs,
    log_reports,
    offset_reports,
    order_repair_jobs,
    restart_jobs,
    restatement_jobs,
    store_tables,
    term_index_jobs,
    topic_reports,
    wide_reads,
    word_counts,
)
from tests.oracle import assert_same

MODULES = [
    compaction_jobs, doc_collections, group_jobs, ingest_jobs, log_reports, offset_reports, order_repair_jobs,
    restart_jobs, restatement_jobs, store_tables, term_index_jobs, topic_reports, wide_reads, word_counts,
]
# The sliding window is too large to compare row by row here (test_words checks it against a brute
# force); size quantiles are estimates, checked within their error bound in test_unfixed_results.
SKIP = {"sliding_word_count", "message_size_quantiles"}


def _cases():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL"):
                job = name[: -len("_SQL")].lower()
                fn = getattr(mod, job, None)
                if fn is not None and fn.__module__ == mod.__name__ and job not in SKIP:
                    yield pytest.param(mod, job, getattr(mod, name), id=job)


@pytest.mark.parametrize("mod,job,sql", list(_cases()))
def test_job_matches_sql(spark, sf001, mod, job, sql):
    assert_same(getattr(mod, job)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("mod,job,sql", list(_cases()))
def test_job_matches_sql_on_odd_rows(spark, odd, mod, job, sql):
    assert_same(getattr(mod, job)(spark, odd), odd, sql)
