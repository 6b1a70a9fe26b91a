"""Jobs that go on from committed positions, and what a stop or a repeated run leaves behind."""

import datetime as dt

import pytest

from logsluice.config import new_run_dir
from logsluice.operators.merge import MergedTable
from logsluice.operators.offsets import newest_bounds
from logsluice.plans import group_jobs, restart_jobs
from logsluice.plans.ingest_jobs import ACCESS_LOG_RELAY_SQL
from logsluice.sources.tables import read_table
from logsluice.streaming.positions import GroupPositions
from tests.oracle import assert_same


def test_a_repeated_day_adds_nothing(spark, odd):
    target = new_run_dir(spark, "test")
    first = sorted(group_jobs.daily_log_load(spark, odd, target=target).collect())
    loaded = group_jobs.loaded_lines(spark, target).count()
    assert loaded == sum(r["loaded"] for r in first) > 0
    group_jobs.load_day(spark, odd, dt.date(2026, 3, 5), target)
    assert sorted(group_jobs.daily_log_load(spark, odd, target=target).collect()) == first
    again = group_jobs.loaded_lines(spark, target)
    assert again.count() == loaded == again.select("topic", "partition", "offset").distinct().count()


@pytest.mark.parametrize("stop", [1, 3, 4])
def test_a_stop_between_outputs_leaves_all_complete(spark, odd, stop):
    result = restart_jobs.access_log_fan_out(spark, odd, stop_after_output=stop)
    assert_same(result, odd, restart_jobs.ACCESS_LOG_FAN_OUT_SQL)


def test_a_relay_stopped_before_its_commit_publishes_again_under_the_same_keys(spark, odd):
    target = new_run_dir(spark, "test")
    relayed = restart_jobs.access_log_relay_restart(spark, odd, target=target).persist()
    assert_same(relayed.drop("copies"), odd, ACCESS_LOG_RELAY_SQL)
    assert {r["copies"] for r in relayed.select("copies").distinct().collect()} == {2}
    # The next start goes on from the committed positions, lowered to the newest bounds, which were captured earlier.
    restart_jobs.access_log_relay_restart(spark, odd, target=target, stop_before_commit=False)
    bounds = newest_bounds(read_table(spark, odd, "topic_bounds")).withColumnsRenamed({"topic": "source_topic", "partition": "source_partition"})
    above = relayed.join(bounds, ["source_topic", "source_partition"]).where("source_offset >= latest").count()
    assert spark.read.parquet(f"{target}/relay_topic").count() == 2 * relayed.count() + above


def test_a_rewound_group_finds_its_position(spark, odd):
    target = new_run_dir(spark, "test")
    report = group_jobs.group_rewind_to_time(spark, odd, target=target).collect()
    stored = GroupPositions(spark, f"{target}/positions").before(group_jobs.REWIND_GROUP).collect()
    assert {(r["partition"], r["new_offset"]) for r in report} == {(r["partition"], r["stored"]) for r in stored}


def test_a_merge_rewrites_only_the_parts_it_touches(spark):
    like = spark.createDataFrame([], "k string, v string")
    table = MergedTable(f"{new_run_dir(spark, 'test')}/t", like, ["k"], parts=8)
    table.merge(spark.createDataFrame([(f"k{i}", None if i % 2 else "") for i in range(40)], "k string, v string"), 1)
    change = spark.createDataFrame([("k1", ""), ("k2", ""), ("new", None)], "k string, v string")
    for _ in range(2):
        table.merge(change, 2)
        assert sorted(tuple(r) for r in table.changes().collect()) == [(1, 40, 0, 0), (2, 1, 1, 1)]
        rows = {r["k"]: r["v"] for r in table.rows().collect()}
        assert len(rows) == table.rows().count() == 41
        assert rows["k1"] == "" and rows["k3"] is None and rows["new"] is None
    assert table._stored().where("batch_id = 2").select("part").distinct().count() <= 3
    table.merge(change, 3)
    assert table.changes().where("load = 3").select("inserted", "replaced", "unchanged").first()[:] == (0, 0, 3)


def test_an_empty_target_has_no_positions(spark):
    positions = GroupPositions(spark, f"{new_run_dir(spark, 'test')}/positions")
    assert positions.last() == -1 and positions.before("any").count() == 0
