"""Offset operators against worked examples and brute-force versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logsluice.operators import offsets as off
from logsluice.operators import traffic

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _bounds(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, earliest long, latest long")


def _positions(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, stored long")


def test_repair_cases(spark):
    bounds = _bounds(spark, [("t", p, 100, 500) for p in range(5)])
    stored = _positions(spark, [("t", 0, 250), ("t", 1, 40), ("t", 2, 500), ("t", 3, 900), ("t", 9, 300)])
    for policy, missing in [("smallest", 100), ("largest", 500), (None, 100), ("SMALLEST", 100)]:
        got = {r["partition"]: r["start"] for r in off.repair_offsets(bounds, stored, policy).collect()}
        assert got == {0: 250, 1: 100, 2: 500, 3: 500, 4: missing}
    assert off.repair_offsets(bounds, stored, "none").count() == 0
    unknown = off.repair_offsets(bounds, _positions(spark, []), "largest")
    assert {r["start"] for r in unknown.collect()} == {100}
    skips = {r["partition"]: r["skipped"] for r in off.clamp_skips(off.repair_offsets(bounds, stored)).collect()}
    assert skips[1] == 60 and skips[0] == 0


def test_snapshot_starts(spark):
    as_of = T0 + dt.timedelta(days=7)
    commits = spark.createDataFrame(
        [
            ("g", "t", 0, 5, as_of - dt.timedelta(hours=2), None),
            ("g", "t", 1, 7, as_of - dt.timedelta(hours=2), None),
            ("g", "t", 0, 9, as_of - dt.timedelta(hours=1), None),
            ("g", "t", 1, 8, as_of - dt.timedelta(hours=1), None),
            ("g", "t", 1, 3, as_of - dt.timedelta(hours=1), None),
            ("g", "t", 0, 99, as_of - dt.timedelta(days=40), None),
        ],
        "group_id string, topic string, partition int, offset long, batch_time timestamp, metadata string",
    )
    bounds = spark.createDataFrame(
        [("t", p, 0, 100, as_of - dt.timedelta(minutes=5)) for p in range(3)],
        "topic string, partition int, earliest long, latest long, captured_at timestamp",
    )
    got = {r["partition"]: r["start"] for r in off.snapshot_starts(commits, bounds, "g", "t", as_of).collect()}
    assert got == {0: 9, 1: 8, 2: 0}
    old_only = commits.where(F.col("offset") == 99)
    assert {r["start"] for r in off.snapshot_starts(old_only, bounds, "g", "t", as_of).collect()} == {0}


def test_out_of_range_is_an_as_of_join(spark):
    rng = random.Random(7)
    caps, commits = [], []
    for i in range(20):
        caps.append(("t", i % 2, 10 * i, 10 * i + 50, T0 + dt.timedelta(hours=i)))
    for j in range(60):
        p = rng.randrange(3)
        commits.append(("g", "t", p, rng.randrange(0, 300), T0 + dt.timedelta(minutes=rng.randrange(-120, 1500))))
    cdf = spark.createDataFrame([c + (None,) for c in commits], "group_id string, topic string, partition int, offset long, batch_time timestamp, metadata string")
    bdf = spark.createDataFrame(caps, "topic string, partition int, earliest long, latest long, captured_at timestamp")
    got = {(r["partition"], r["offset"], r["batch_time"]): r["reason"] for r in off.out_of_range_commits(cdf, bdf).collect()}
    want = {}
    for g, t, p, o, bt in set(commits):
        prior = [c for c in caps if c[1] == p and c[4] <= bt]
        if not prior:
            want[(p, o, bt)] = "no_bounds"
            continue
        e, l = max(prior, key=lambda c: c[4])[2:4]
        if o < e:
            want[(p, o, bt)] = "below_earliest"
        elif o > l:
            want[(p, o, bt)] = "above_latest"
    got = {(k[0], k[1], k[2].replace(tzinfo=None)): v for k, v in got.items()}
    want = {(k[0], k[1], k[2].astimezone(dt.timezone.utc).replace(tzinfo=None)): v for k, v in want.items()}
    assert got == want


def test_late_arrivals_match_brute_force_across_blocks(spark):
    rng = random.Random(3)
    msgs = []
    for p in range(2):
        ts = T0
        for o in range(0, 400, rng.choice([1, 2])):
            ts = ts + dt.timedelta(seconds=rng.randrange(0, 30))
            late = ts - dt.timedelta(seconds=rng.randrange(0, 400)) if rng.random() < 0.2 else ts
            msgs.append(("t", p, o, late))
    df = spark.createDataFrame(msgs, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r["partition"], r["offset"]): round(r["delay_seconds"], 3) for r in traffic.late_arrivals(df, 60, block=16).collect()}
    want = {}
    for p in range(2):
        rows = sorted((m for m in msgs if m[1] == p), key=lambda m: m[2])
        prior = None
        for m in rows:
            if prior is not None and (prior - m[3]).total_seconds() > 60:
                want[(p, m[2])] = round((prior - m[3]).total_seconds(), 3)
            prior = m[3] if prior is None else max(prior, m[3])
    assert got == want


def test_rate_limited_batches(spark):
    df = spark.createDataFrame([("t", 0, o) for o in [5, 6, 404, 405, 900]] + [("t", 1, o) for o in [0, 399, 400]], "topic string, partition int, offset long")
    got = {(r["partition"], r["offset"]): r["batch_id"] for r in off.rate_limited_batches(df, 400).collect()}
    assert got == {(0, 5): 0, (0, 6): 0, (0, 404): 0, (0, 405): 1, (0, 900): 2, (1, 0): 0, (1, 399): 0, (1, 400): 1}
