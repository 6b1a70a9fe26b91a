"""Keyed writes: replays change nothing, keys resolve by explicit order, absent cells keep old values."""

from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.operators.keyed import bind_positions, merge_cells, newest_per_key, read_batches, write_batch


def test_write_twice_equals_once(spark):
    path = f"{new_run_dir(spark, 'test_keyed')}/t"
    df = spark.createDataFrame([("k1", 1, "a"), ("k1", 2, "b"), ("k2", 1, None)], "k string, seq int, v string")
    write_batch(df, path, 0)
    once = sorted(newest_per_key(read_batches(spark, path), ["k"], ["seq"]).drop("batch_id").collect())
    write_batch(df, path, 0)
    twice = sorted(newest_per_key(read_batches(spark, path), ["k"], ["seq"]).drop("batch_id").collect())
    assert once == twice
    assert {r["k"]: r["v"] for r in once} == {"k1": "b", "k2": None}
    write_batch(spark.createDataFrame([("k3", 1, "c")], "k string, seq int, v string"), path, 1)
    assert read_batches(spark, path).where("batch_id = 0").count() == 3


def test_merge_cells_keeps_absent_cells(spark):
    df = spark.createDataFrame(
        [("r", 0, "x", "1"), ("r", 1, None, "2"), ("s", 0, None, None)], "rowkey string, batch_id long, a string, b string"
    )
    got = {r["rowkey"]: (r["a"], r["b"]) for r in merge_cells(df, ["rowkey"], "batch_id", ["a", "b"]).collect()}
    assert got == {"r": ("x", "2"), "s": (None, None)}


def test_bind_positions(spark):
    df = spark.createDataFrame([(1, "a", "b", None)], "_1 long, _2 string, _3 string, _4 string")
    assert bind_positions(df, ["id", "col1", "col2", "col3"]).columns == ["id", "col1", "col2", "col3"]


def test_snapshot_then_new_batches_equals_full_history(spark):
    from logsluice.operators.keyed import snapshot_state, table_state

    path = f"{new_run_dir(spark, 'test_snapshot')}/t"
    cols = "k string, seq int, v string"
    write_batch(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], cols), path, 0)
    write_batch(spark.createDataFrame([("a", 2, "z")], cols), path, 1)
    assert snapshot_state(spark, path, ["k"], ["seq"]) == 1
    write_batch(spark.createDataFrame([("b", 3, None), ("c", 1, "w")], cols), path, 2)
    got = sorted((r["k"], r["v"]) for r in table_state(spark, path, ["k"], ["seq"]).collect())
    full = sorted((r["k"], r["v"]) for r in newest_per_key(read_batches(spark, path), ["k"], ["seq"]).collect())
    assert got == full == [("a", "z"), ("b", None), ("c", "w")]


def test_upserts_keep_the_rows_of_earlier_loads(spark, sf001, tmp_path):
    from logsluice.plans.store_tables import company_table_upsert
    from logsluice.sources.tables import read_table

    target = str(tmp_path / "table")
    records = read_table(spark, sf001, "company_records")
    for load in (0, 1):
        part = str(tmp_path / f"part{load}")
        records.where(F.col("record_id") % 2 == load).write.parquet(f"{part}/company_records.parquet")
        state = company_table_upsert(spark, part, target=target, load=load)
    key = lambda row: tuple(str(value) for value in row)
    assert sorted(state.collect(), key=key) == sorted(company_table_upsert(spark, sf001).collect(), key=key)
