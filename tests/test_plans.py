"""Physical plans: no Python in the loop, filters and column lists reach the scan."""

import contextlib
import io

import pytest

from logsluice.plans import log_reports, offset_reports, store_tables, topic_reports, wide_reads, word_counts


def _plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[1]


def test_projected_read_prunes_and_pushes(spark, sf001):
    plan = _plan(store_tables.web_stat_projected_read(spark, sf001))
    assert "ReadSchema: struct<host:string,domain:string>" in plan
    assert "EqualTo(host,EU)" in plan


def test_range_scan_pushes_key_range(spark, sf001):
    plan = _plan(wide_reads.wide_rowkey_range_scan(spark, sf001))
    assert "GreaterThanOrEqual(rowkey," in plan and "LessThan(rowkey," in plan


@pytest.mark.parametrize(
    "job",
    [
        log_reports.house_hourly_traffic,
        log_reports.top_urls_per_house,
        log_reports.source_ip_sessions,
        topic_reports.late_arrival_report,
        topic_reports.partition_load,
        offset_reports.consumer_lag,
        word_counts.top_words_per_hour,
    ],
)
def test_no_python_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_parsed_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(log_reports.top_talkers(spark, sf001))
    assert "key:string" not in plan.split("ReadSchema:")[1].split("\n")[0]
