"""Compaction planning on listing rows built here, and a compaction of a small ORC folder."""

import datetime as dt
import os

import pytest

from logsluice.config import new_run_dir
from logsluice.operators.compaction import compact_table, compaction_plan

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
MIB = 1024 * 1024


def test_plan_skips_hidden_and_empty(spark):
    base = "/warehouse/w/dayid=20260302"
    listing = spark.createDataFrame(
        [
            (f"{base}/hourid=01/a.orc", 100 * MIB, T0),
            (f"{base}/hourid=01/b.orc", 100 * MIB, T0),
            (f"{base}/hourid=01/_SUCCESS", 0, T0),
            (f"{base}/hourid=01/.a.orc.crc", 10, T0),
            (f"{base}/hourid=01/_temporary/0/c.orc", 5 * MIB, T0),
            (f"{base}/hourid=02/empty.orc", 0, T0),
            (f"{base}/direct.orc", 1, T0),
        ],
        "path string, length long, modification_time timestamp",
    )
    got = {r["directory"]: (r["files"], r["bytes"], r["target_files"]) for r in compaction_plan(listing).collect()}
    assert got == {f"{base}/hourid=01": (2, 200 * MIB, 2), base: (1, 1, 1)}


def test_compaction_keeps_rows_and_shrinks_files(spark):
    run = new_run_dir(spark, "test_compaction")
    rows = [(i, f"v{i}", "20260302", f"{i % 2:02d}") for i in range(200)] + [(1, "v1", "20260302", "01")]
    df = spark.createDataFrame(rows, "n long, v string, dayid string, hourid string")
    df.repartition(6).write.partitionBy("dayid", "hourid").orc(f"{run}/src")
    report = {r["directory"]: r for r in compact_table(spark, f"{run}/src", f"{run}/out", ["dayid", "hourid"]).collect()}
    assert set(report) == {"dayid=20260302/hourid=00", "dayid=20260302/hourid=01"}
    for r in report.values():
        assert r["status"] == "merge success" and r["files_after"] == 1 and r["rows_after"] == r["rows_before"]
        assert r["files_before"] > 1
    before = sorted(spark.read.orc(f"{run}/src").select("n", "v").collect())
    after = sorted(spark.read.orc(f"{run}/out").select("n", "v").collect())
    assert before == after
    assert os.path.isdir(f"{run}/src/dayid=20260302")


def test_refuses_streaming_sink_folder(spark):
    run = new_run_dir(spark, "test_compaction_stream")
    spark.createDataFrame([(1, "20260302", "00")], "n long, dayid string, hourid string").write.partitionBy(
        "dayid", "hourid"
    ).orc(f"{run}/src")
    os.makedirs(f"{run}/src/_spark_metadata")
    with open(f"{run}/src/_spark_metadata/0", "w") as f:
        f.write("v1\n")
    with pytest.raises(ValueError):
        compact_table(spark, f"{run}/src", f"{run}/out", ["dayid", "hourid"])


def test_refuses_files_outside_the_partition_folders(spark):
    run = new_run_dir(spark, "test_compaction_stray")
    rows = spark.createDataFrame([(1, "20260302", "00"), (2, "20260302", "01")], "n long, dayid string, hourid string")
    rows.write.partitionBy("dayid", "hourid").orc(f"{run}/src")
    rows.select("n").write.orc(f"{run}/src/dayid=20260303")
    with pytest.raises(ValueError, match="outside"):
        compact_table(spark, f"{run}/src", f"{run}/out", ["dayid", "hourid"])
    assert not os.path.exists(f"{run}/out")


def test_failed_compaction_leaves_source_whole(spark):
    run = new_run_dir(spark, "test_compaction_failure")
    rows = [(i, f"v{i}", "20260302", "00") for i in range(50)]
    spark.createDataFrame(rows, "n long, v string, dayid string, hourid string").repartition(3).write.partitionBy(
        "dayid", "hourid"
    ).orc(f"{run}/src")
    os.makedirs(f"{run}/out")
    with open(f"{run}/out/placeholder", "w") as f:
        f.write("an output folder that already exists\n")
    with pytest.raises(Exception):
        compact_table(spark, f"{run}/src", f"{run}/out", ["dayid", "hourid"])
    assert sorted(spark.read.orc(f"{run}/src").select("n").collect()) == [(i,) for i in range(50)]
