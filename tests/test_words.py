"""Word counts: the pane-based sliding window equals copying every row into every window."""

import datetime as dt
import random

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    return spark.createDataFrame(rows, "timestamp timestamp, value string")


def test_sliding_job_with_state_retention_keeps_on_time_counts(spark, sf001):
    from logsluice.plans import word_counts

    exact = word_counts.sliding_word_count(spark, sf001, window_seconds=60, slide_seconds=20)
    bounded = word_counts.sliding_word_count(spark, sf001, window_seconds=60, slide_seconds=20, state_retention="30 days")
    assert sorted(exact.collect()) == sorted(bounded.collect())


def test_sliding_job_keeps_state_for_message_keys_only(spark, sf001):
    from logsluice.config import new_run_dir
    from logsluice.plans import word_counts

    target = new_run_dir(spark, "test")
    first = word_counts.sliding_word_count(spark, sf001, window_seconds=60, slide_seconds=20, target=target)
    states = spark.read.format("state-metadata").load(f"{target}/checkpoint/{word_counts.WORD_GROUP}").collect()
    assert {r["operatorName"] for r in states} == {"dedupe"}
    before = sorted(first.collect())
    again = word_counts.sliding_word_count(spark, sf001, window_seconds=60, slide_seconds=20, target=target)
    assert sorted(again.collect()) == before
