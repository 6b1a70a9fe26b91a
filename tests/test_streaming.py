"""Streaming ingest: a stopped or failed query resumes from its checkpoint without loss or repeats."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.operators.access_log import relay_lines
from logsluice.operators.keyed import read_batches, write_batch
from logsluice.sources.streams import message_stream
from logsluice.streaming.runner import CommitLog, positioned_ingest

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema(
    [("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("key", pa.string()),
     ("value", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC"))]
)


def _line(i):
    # Made-up access-log line: 14 comma-separated fields, the url last.
    return f"s{i},H{i % 3},t,10.0.0.{i},192.0.2.1,{1000 + i},443,,,,,,,http://h{i}.example/"


def _land(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.table({f.name: list(c) for f, c in zip(SCHEMA, cols)}, schema=SCHEMA)
    pq.write_table(table, f"{folder}/{name}")
    # Files land in name order, a second apart, as a topic delivers its offsets in order.
    landed = sorted(os.listdir(folder))
    stamp = 1_700_000_000 + landed.index(name)
    os.utime(f"{folder}/{name}", (stamp, stamp))


def _rows(partition, offsets):
    return [("weblog", partition, o, None, _line(o) if o % 7 else "short,line", T0 + dt.timedelta(seconds=o)) for o in offsets]


def _run(spark, landing, run, fail_batch=None):
    commits = CommitLog(spark, f"{run}/commits")
    state = {"failed": False}

    def publish(batch, batch_id):
        write_batch(relay_lines(batch, "g"), f"{run}/out", batch_id)
        if fail_batch is not None and batch_id == fail_batch and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("injected failure after the write, before the commit")

    stream = message_stream(spark, landing, "msgs", max_files_per_trigger=1)
    positioned_ingest(spark, stream, "g", f"{run}/checkpoint", commits, publish)
    return commits


def _published(spark, run):
    return [
        (r["source_partition"], r["source_offset"])
        for r in read_batches(spark, f"{run}/out").select("source_partition", "source_offset").collect()
    ]


def test_restart_resumes_without_loss_or_repeat(spark):
    run = new_run_dir(spark, "test_restart")
    landing = f"{run}/landing"


    os.makedirs(landing, exist_ok=True)
    _land(landing, "msgs-000.parquet", _rows(0, range(0, 10)) + _rows(1, range(0, 5)))
    _run(spark, landing, run)
    # More messages land while the job is stopped, with a repeated delivery of earlier ones.
    _land(landing, "msgs-001.parquet", _rows(0, range(10, 20)) + _rows(0, range(5, 10)) + _rows(1, range(5, 8)))
    commits = _run(spark, landing, run)
    got = _published(spark, run)
    want = [(p, o) for p, n in [(0, 20), (1, 8)] for o in range(n) if o % 7]
    assert sorted(got) == sorted(want)
    positions = {r["partition"]: r["position"] for r in commits.positions("g").collect()}
    assert positions == {0: 20, 1: 8}


def test_failure_between_write_and_commit_replays_the_batch(spark):
    run = new_run_dir(spark, "test_failure")
    landing = f"{run}/landing"


    os.makedirs(landing, exist_ok=True)
    _land(landing, "msgs-000.parquet", _rows(0, range(0, 6)))
    _land(landing, "msgs-001.parquet", _rows(0, range(6, 12)))
    with pytest.raises(Exception):
        _run(spark, landing, run, fail_batch=1)
    _run(spark, landing, run)
    got = _published(spark, run)
    assert sorted(got) == [(0, o) for o in range(12) if o % 7]
    assert len(got) == len(set(got))


def test_empty_batches_write_nothing(spark):
    run = new_run_dir(spark, "test_empty")
    landing = f"{run}/landing"


    os.makedirs(landing, exist_ok=True)
    _land(landing, "msgs-000.parquet", _rows(0, range(0, 3)))
    commits = _run(spark, landing, run)
    _run(spark, landing, run)
    assert commits.history().select("batch_time").distinct().count() == 1
    assert spark.read.parquet(f"{run}/out").select(F.countDistinct("batch_id")).first()[0] == 1


def test_wide_ingest_twice_gives_same_table(spark):
    from logsluice.operators.access_log import wide_rows
    from logsluice.operators.keyed import merge_cells

    run = new_run_dir(spark, "test_wide_twice")
    landing = f"{run}/landing"
    os.makedirs(landing, exist_ok=True)
    _land(landing, "msgs-000.parquet", _rows(0, range(0, 10)) + _rows(1, range(0, 4)))
    _land(landing, "msgs-001.parquet", _rows(0, range(10, 14)) + _rows(0, range(3, 6)))
    cells = ["topic", "part", "offset", "ifParseNormal", "houseid", "gathertime", "srcip", "destip", "srcport", "desport", "url"]

    def ingest(attempt):
        commits = CommitLog(spark, f"{run}/commits-{attempt}")

        def upsert(batch, batch_id):
            write_batch(wide_rows(batch, "g").drop("_seq"), f"{run}/wide", batch_id)

        stream = message_stream(spark, landing, "msgs", max_files_per_trigger=1)
        positioned_ingest(spark, stream, "g", f"{run}/checkpoint-{attempt}", commits, upsert)
        return sorted(tuple(r) for r in merge_cells(read_batches(spark, f"{run}/wide"), ["rowkey"], "batch_id", cells).collect())

    first = ingest(1)
    second = ingest(2)
    assert first == second
    assert len(first) == 18
    flagged = [r for r in first if r[4] == "0"]
    assert flagged and all(r[5] is None and r[2] is not None for r in flagged)


def test_offsets_landing_in_reverse_order_are_all_processed_once(spark):
    run = new_run_dir(spark, "test_late_offsets")
    landing = f"{run}/landing".removeprefix("file://").removeprefix("file:")
    os.makedirs(landing, exist_ok=True)
    expected = set()
    for k, offsets in enumerate([range(40_000, 40_010), range(20, 30), range(5, 25)]):
        pq.write_table(
            pa.table({f.name: list(c) for f, c in zip(SCHEMA, zip(*_rows(0, offsets)))}, schema=SCHEMA),
            f"{landing}/msgs-{9 - k}.parquet",
        )
        os.utime(f"{landing}/msgs-{9 - k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
        expected |= {(0, o) for o in offsets if o % 7}
    _run(spark, landing, run)
    assert sorted(_published(spark, run)) == sorted(expected)


def test_a_stream_reads_a_folder_of_part_files_and_no_look_alike(spark):
    run = new_run_dir(spark, "test_layouts")
    rows = spark.createDataFrame(_rows(0, range(30)), "topic string, partition int, offset long, key string, value string, timestamp timestamp")
    rows.repartition(3).write.parquet(f"{run}/msgs.parquet")
    rows.write.parquet(f"{run}/msgs_backup.parquet")
    rows.limit(2).coalesce(1).write.parquet(f"{run}/msgs-001.parquet")
    commits = _run(spark, run, f"{run}/work")
    assert commits.positions("g").first()["position"] == 30
    assert len(_published(spark, f"{run}/work")) == len([o for o in range(30) if o % 7])


def test_a_second_call_on_the_same_target_goes_on_from_the_first(spark, sf001, tmp_path):
    from logsluice.plans import ingest_jobs, word_counts
    from logsluice.sources.tables import read_table

    root, target = tmp_path / "tables", str(tmp_path / "jobs")
    for name in ("consumer_offsets", "topic_bounds"):
        read_table(spark, sf001, name).write.parquet(str(root / f"{name}.parquet"))

    def land(remainder: int) -> None:
        for name in ("order_messages", "word_messages"):
            part = read_table(spark, sf001, name).where(F.col("offset") % 2 == remainder)
            part.coalesce(1).write.mode("append").parquet(str(root / f"{name}.parquet"))

    jobs = [
        ingest_jobs.order_pair_upsert, ingest_jobs.order_pair_transactional_load, word_counts.running_word_totals,
    ]
    for remainder in (0, 1):
        land(remainder)
        results = [sorted(job(spark, str(root), target=f"{target}/{job.__name__}").collect()) for job in jobs]
    for job, result in zip(jobs, results):
        assert result == sorted(job(spark, sf001).collect())
    batches = spark.read.parquet(f"{target}/order_pair_upsert/orders").select("batch_id").distinct().count()
    assert batches == 2
