"""Jobs without a fixed result, checked against brute-force versions and their error bounds."""

import hashlib
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logsluice.plans import doc_collections, log_reports, wide_reads, word_counts
from tests.oracle import duckdb_result

VALID_SQL = log_reports.VALID_LINES_SQL


def _newest_cells(root):
    newest = {}
    for r in pq.read_table(os.path.join(root, "wide_cells.parquet")).to_pylist():
        if r["family"] != "info":
            continue
        k = (r["rowkey"], r["qualifier"])
        if k not in newest or r["cell_ts"] > newest[k]["cell_ts"]:
            newest[k] = r
    return newest


def _decode(qualifier, raw):
    try:
        text, ok = raw.decode("utf-8"), True
    except UnicodeDecodeError:
        text, ok = raw.decode("utf-8", errors="replace"), False
    width = {"part": 4, "offset": 8}.get(qualifier)
    if width and not (ok and re.fullmatch(r"-?[0-9]+", text)) and len(raw) == width:
        return str(int.from_bytes(raw, "big", signed=True))
    return text


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_wide_reads_match_brute_force(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    cells = {k: _decode(k[1], r["value"]) for k, r in _newest_cells(root).items()}
    rows = defaultdict(dict)
    for (rk, q), v in cells.items():
        rows[rk][q] = v
    quals = ["topic", "part", "offset", "ifParseNormal", "houseid", "gathertime", "srcip", "destip", "srcport", "desport", "url"]
    want = sorted((rk, *[d.get(q, "-1") for q in quals]) for rk, d in rows.items() if d.get("part") == "1")
    assert sorted(tuple(r) for r in wide_reads.wide_table_read(spark, root).collect()) == want
    prefix = hashlib.md5(b"weblog_hist|wide-ingest|1").hexdigest()
    want_range = sorted((rk, q, v) for (rk, q), v in cells.items() if prefix + "|" <= rk < prefix + "}")
    got_range = sorted((r[0], r[1], r[2]) for r in wide_reads.wide_rowkey_range_scan(spark, root).collect())
    assert got_range == want_range


def test_approx_distinct_sources_within_five_percent(spark, sf001):
    got = {r["houseid"]: r["approx_sources"] for r in log_reports.approx_distinct_sources(spark, sf001).collect()}
    exact = duckdb_result(sf001, f"SELECT houseid, count(DISTINCT srcip) AS n FROM ({VALID_SQL}) GROUP BY ALL")
    want = dict(zip(exact["houseid"], exact["n"]))
    assert set(got) == set(want)
    for h, n in want.items():
        assert abs(got[h] - n) <= 0.05 * n


def test_size_quantiles_within_five_percent(spark, sf001):
    got = {r["topic"]: (r["p50"], r["p90"], r["p99"]) for r in log_reports.message_size_quantiles(spark, sf001).collect()}
    exact = duckdb_result(sf001, log_reports.MESSAGE_SIZE_QUANTILES_SQL)
    for t, a, b, c in exact[["topic", "p50", "p90", "p99"]].itertuples(index=False):
        for g, w in zip(got[t], (a, b, c)):
            assert abs(g - w) <= 0.05 * w


def test_prefix_search_returns_only_matches(spark, sf001):
    hits = doc_collections.doc_search_prefix(spark, sf001).collect()
    docs = duckdb_result(sf001, f"SELECT id, body FROM ({doc_collections.NEWEST_DOCUMENTS_SQL}) WHERE collection = 'airports'")
    matching = set()
    for i, body in docs.itertuples(index=False):
        values = " ".join(str(v) for v in json.loads(body).values() if v is not None)
        if any(t.startswith("qx") for t in re.split(r"[^\w]+|_", values.lower()) if t):
            matching.add(i)
    assert len(hits) == min(10, len(matching))
    assert {h["id"] for h in hits} <= matching


def test_appends_cover_every_request_once(spark, sf001):
    for job, coll in [(doc_collections.doc_append, "companies"), (doc_collections.doc_append_maps, "misc"), (doc_collections.stream_doc_append, "misc")]:
        out = job(spark, sf001)
        n = out.count()
        assert n == out.select("id").distinct().count() == out.select("request_id").distinct().count()
        want = duckdb_result(sf001, f"SELECT count(DISTINCT request_id) AS n FROM ({doc_collections.JSON_OBJECT_REQUESTS_SQL}) WHERE collection = '{coll}'")
        assert n == int(want["n"][0])


def test_watermarked_counts_never_exceed_exact(spark, sf001):
    got = word_counts.watermarked_word_count(spark, sf001)
    exact = duckdb_result(
        sf001,
        f"SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS w, word, count(*) AS n FROM ({word_counts.WORD_TOKENS_SQL}) GROUP BY ALL",
    )
    want = {(w.to_pydatetime(), word): n for w, word, n in exact.itertuples(index=False)}
    rows = got.select(F.col("window_start"), "word", "count").toPandas()
    assert len(rows) > 0
    for ws, word, n in rows.itertuples(index=False):
        assert n <= want[(ws.to_pydatetime(), word)]


def test_anomaly_scores(spark, sf001):
    df = log_reports.house_traffic_anomaly(spark, sf001).toPandas()
    assert (df["lines"] >= 0).all()
    spans = df.groupby("houseid")["hour"].agg(["min", "max", "count"])
    hours = ((spans["max"] - spans["min"]).dt.total_seconds() // 3600 + 1).astype(int)
    assert (hours == spans["count"]).all()
    flagged = df[df["is_anomaly"]]
    assert (flagged["robust_z"].abs() > 3.5).all()
    exact = duckdb_result(sf001, f"SELECT houseid, count(*) AS n FROM ({VALID_SQL}) GROUP BY ALL")
    assert dict(zip(exact["houseid"], exact["n"])) == df.groupby("houseid")["lines"].sum().to_dict()
