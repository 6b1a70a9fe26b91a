"""Pair messages: parsing cases, and the replay case for the keyed and the transactional loads."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.operators.keyed import newest_per_key, read_batches
from logsluice.operators.pairs import strict_pairs, text_pairs
from logsluice.plans.ingest_jobs import transactional_load

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_pair_cases(spark):
    values = ["abc,3", "a,1,x", ",3", "a,,x", "a, 3", "abc,", "abc", None, "", "a,2147483648", "a,-7,,"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    text = {r["offset"]: (r["name"], r["id_text"], r["reason"]) for r in text_pairs(df).collect()}
    strict = {r["offset"]: (r["name"], r["id"], r["reason"]) for r in strict_pairs(df).collect()}
    assert text[0] == ("abc", "3", None) and strict[0] == ("abc", 3, None)
    assert text[1] == ("a", "1", None) and strict[1] == ("a", 1, None)
    assert text[2] == ("", "3", None) and strict[2] == ("", 3, None)
    assert text[3] == ("a", "", None) and strict[3][2] == "bad_id"
    assert text[4] == ("a", " 3", None) and strict[4][2] == "bad_id"
    assert text[5][2] == "too_few_parts" and strict[5][2] == "too_few_parts"
    assert text[6][2] == "too_few_parts" and strict[6][2] == "too_few_parts"
    assert text[7][2] == "null_value" and strict[7][2] == "null_value"
    assert text[8][2] == "too_few_parts"
    assert strict[9][2] == "bad_id"
    assert strict[10] == ("a", -7, None)


def _orders(rows):
    return pa.table(
        {
            "topic": pa.array(["orders"] * len(rows), pa.string()), "partition": pa.array([0] * len(rows), pa.int32()),
            "offset": pa.array([r[0] for r in rows], pa.int64()), "key": pa.array([None] * len(rows), pa.string()),
            "value": pa.array([r[1] for r in rows], pa.string()), "timestamp": pa.array([T0 + dt.timedelta(seconds=r[0]) for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )


def test_replayed_pairs(spark):
    rows = [(0, "a,1"), (1, "b,2"), (2, "c,1")]
    df = spark.createDataFrame(
        [("orders", 0, o, None, v, T0 + dt.timedelta(seconds=o)) for o, v in rows * 2],
        "topic string, partition int, offset long, key string, value string, timestamp timestamp",
    )
    pairs = text_pairs(df).where(F.col("reason").isNull()).select(F.col("id_text").alias("orderid"), "name", "timestamp", "partition", "offset")
    table = {r["orderid"]: r["name"] for r in newest_per_key(pairs, ["orderid"], ["timestamp", "partition", "offset"]).collect()}
    assert table == {"1": "c", "2": "b"}

    land = new_run_dir(spark, "test_pairs_landing")
    os.makedirs(land)
    pq.write_table(_orders(rows), f"{land}/order_messages-0.parquet")
    pq.write_table(_orders(rows), f"{land}/order_messages-1.parquet")
    empty = pa.table(
        {"group_id": pa.array([], pa.string()), "topic": pa.array([], pa.string()), "partition": pa.array([], pa.int32()),
         "offset": pa.array([], pa.int64()), "batch_time": pa.array([], pa.timestamp("us", tz="UTC")), "metadata": pa.array([], pa.string())}
    )
    pq.write_table(empty, f"{land}/consumer_offsets.parquet")
    ledger = read_batches(spark, transactional_load(spark, land, "g", max_files_per_trigger=1))
    loaded = sorted((r["offset"], r["name"], r["id"]) for r in ledger.where("kind = 'row'").collect())
    assert loaded == [(0, "a", 1), (1, "b", 2), (2, "c", 1)]
    positions = ledger.where("kind = 'offset'").groupBy("partition").agg(F.max("offset")).collect()
    assert [tuple(r) for r in positions] == [(0, 3)]


def test_line_breaks_are_part_of_an_id(spark):
    rows = spark.createDataFrame([("a,3,\r",), ("a,3\n",), ("a,3",), ("a,3,,",)], "value string")
    assert [r["id_text"] for r in text_pairs(rows).collect()] == ["3", "3\n", "3", "3"]
    assert [r["id"] for r in strict_pairs(rows).collect()] == [3, None, 3, 3]
