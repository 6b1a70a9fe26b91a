"""Properties over generated rows: repair stays in bounds, id order is offset order, upserts are idempotent."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsluice.functions.ids import message_id
from logsluice.operators import offsets as off
from logsluice.operators.keyed import merge_cells, newest_per_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

bounds_st = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=6,
    unique_by=lambda t: t[0],
)


@SETTINGS
@given(bounds=bounds_st, stored=st.lists(st.tuples(st.integers(0, 8), st.integers(-10, 2 * 10**6)), max_size=8, unique_by=lambda t: t[0]),
       policy=st.sampled_from(["smallest", "largest", None]))
def test_repaired_offsets_lie_within_bounds(spark, bounds, stored, policy):
    b = spark.createDataFrame([("t", p, min(x, y), max(x, y)) for p, x, y in bounds], "topic string, partition int, earliest long, latest long")
    s = spark.createDataFrame([("t", p, o) for p, o in stored], "topic string, partition int, stored long")
    rows = off.repair_offsets(b, s, policy).collect()
    assert len(rows) == len(bounds)
    for r in rows:
        assert r["earliest"] <= r["start"] <= r["latest"]


@SETTINGS
@given(offsets=st.lists(st.integers(0, 10**15), min_size=2, max_size=30, unique=True), partition=st.integers(0, 50))
def test_id_order_is_offset_order(spark, offsets, partition):
    df = spark.createDataFrame([("weblog", partition, o) for o in offsets], "topic string, partition int, offset long")
    ids = [r[0] for r in df.select(message_id(F.col("topic"), "g", F.col("partition"), F.col("offset")), "offset").orderBy("offset").collect()]
    assert ids == sorted(ids)


rows_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5), st.one_of(st.none(), st.text(max_size=3))),
    max_size=12,
    unique_by=lambda t: (t[0], t[1]),
)


@SETTINGS
@given(rows=rows_st)
def test_upserting_twice_equals_once(spark, rows):
    df = spark.createDataFrame(rows, "k string, seq int, v string")
    once = sorted(newest_per_key(df, ["k"], ["seq", "v"]).collect())
    twice = sorted(newest_per_key(df.unionByName(df), ["k"], ["seq", "v"]).collect())
    assert once == twice
    cells_once = sorted(merge_cells(df, ["k"], "seq", ["v"]).collect())
    cells_twice = sorted(merge_cells(df.unionByName(df), ["k"], "seq", ["v"]).collect())
    assert cells_once == cells_twice
