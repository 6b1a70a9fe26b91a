"""Traffic operators against brute-force versions on rows built here."""

import datetime as dt
import random

from logsluice.operators import traffic

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_sessions_stitched_across_pieces_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for ip in ["a", "b", "c"]:
        t = T0
        for _ in range(120):
            t = t + dt.timedelta(seconds=rng.choice([5, 30, 200, 299, 300, 301, 900]))
            rows.append((ip, t))
    rows.append(("a", T0 + dt.timedelta(seconds=10)))
    df = spark.createDataFrame(rows, "srcip string, timestamp timestamp")
    got = sorted(
        (r["srcip"], r["session_start"], r["session_end"], r["lines"])
        for r in traffic.sessions(df, "srcip", gap_seconds=300).collect()
    )
    want = []
    for ip in ["a", "b", "c"]:
        ts = sorted(t for k, t in rows if k == ip)
        start, prev, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > 300:
                want.append((ip, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((ip, start, prev, n))
    norm = lambda x: x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x
    assert [(a, norm(b), norm(c), d) for a, b, c, d in got] == sorted((a, norm(b), norm(c), d) for a, b, c, d in want)


def test_distinct_sources_of_small_and_large_houses(spark):
    large = spark.range(40_000).selectExpr("'large' AS houseid", "concat('10.', id % 20000) AS srcip")
    small = spark.createDataFrame([("small", ""), ("small", "1.1.1.1"), ("small", "")], "houseid string, srcip string")
    got = {r["houseid"]: r["approx_sources"] for r in traffic.approx_distinct_sources(large.union(small)).collect()}
    assert round(got["small"]) == 2 and abs(got["large"] - 20_000) <= 1_000


def test_a_burst_in_a_steady_house_is_flagged(spark):
    hours = [("steady", T0 + dt.timedelta(hours=h), 500 if h == 7 else 5) for h in range(12)]
    hours += [("quiet", T0 + dt.timedelta(hours=h), 1) for h in (0, 5, 11)]
    lines = spark.createDataFrame(hours, "houseid string, timestamp timestamp, n int").selectExpr(
        "houseid", "timestamp", "explode(sequence(1, n)) AS line"
    )
    flagged = traffic.hourly_anomalies(lines).where("is_anomaly").collect()
    assert [(r["houseid"], r["lines"]) for r in flagged] == [("steady", 500)]
