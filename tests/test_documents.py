"""Document operators on small request rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from logsluice.operators import documents as D

T0 = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
COLS = "request_id long, collection string, doc_id string, media_type string, version long, ttl string, written_at timestamp, body string"


def _requests(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_search_tokens_split_on_non_alphanumerics(spark):
    reqs = _requests(
        spark,
        [
            (1, "c", "a", None, None, None, T0, '{"n":"HP.com","code":"023"}'),
            (2, "c", "b", None, None, None, T0, '{"n":"x0234"}'),
            (3, "c", "c", None, None, None, T0, '{"n":"Zürich QXa"}'),
            (4, "c", "d", None, None, None, T0, '{"n":'),
        ],
    )
    docs = D.newest_documents(reqs)
    assert {r["id"] for r in D.search_term(docs, "023").collect()} == {"a"}
    assert {r["id"] for r in D.search_term(docs, "hp").collect()} == {"a"}
    assert {r["id"] for r in D.search_prefix(docs, "qx").collect()} == {"c"}
    assert {r["id"] for r in docs.collect()} == {"a", "b", "c"}


def test_live_versions(spark):
    reqs = _requests(
        spark,
        [
            (1, "airports", "A", None, 2, None, T0, '{"iata":"AAA","name":"old"}'),
            (2, "airports", "A", None, 3, "1h", T0, '{"iata":"AAA","name":"expired"}'),
            (3, "airports", "B", None, None, None, T0, '{"iata":"BBB","name":"null version"}'),
            (4, "airports", "B", None, 1, "2d", T0, '{"iata":"BBB","name":"v1"}'),
            (5, "airports", "C", None, 1, "soon", T0, '{"iata":"CCC"}'),
            (6, "airports", None, None, 1, None, T0, '{"iata":"DDD"}'),
            (7, "airports", "E", None, 1, "0s", T0, '{"iata":"EEE"}'),
        ],
    )
    accepted, rejected = D.with_meta(reqs)
    assert {r["request_id"]: r["reason"] for r in rejected.collect()} == {5: "invalid_ttl", 6: "null_id", 7: "invalid_ttl"}
    live = {r["id"]: r["name"] for r in D.live_versions(accepted, T0 + dt.timedelta(hours=2)).collect()}
    assert live == {"B": "v1"}


def test_keyed_by_field_rejections_and_whole_replace(spark):
    reqs = _requests(
        spark,
        [
            (1, "trips", None, None, None, None, T0, '{"deptid":"d1","a":"1","b":"2"}'),
            (2, "trips", None, None, None, None, T0 + dt.timedelta(seconds=1), '{"deptid":"d1","a":"3"}'),
            (3, "trips", None, None, None, None, T0, '{"a":"1"}'),
            (4, "trips", None, None, None, None, T0, '{"deptid":null}'),
            (5, "trips", None, None, None, None, T0, None),
            (6, "trips", None, None, None, None, T0, "[1,2]"),
        ],
    )
    accepted, rejected = D.keyed_by_field(reqs, "deptid")
    assert {r["request_id"] for r in rejected.collect()} == {3, 4, 5, 6}
    docs = {r["id"]: r["doc"] for r in D.replace_documents(accepted).collect()}
    assert docs == {"d1": {"deptid": "d1", "a": "3"}}


def test_field_inventory_types(spark):
    reqs = _requests(
        spark,
        [
            (1, "m", None, None, None, None, T0, '{"y":1999,"n":null,"o":{"a":1},"l":[1],"b":true}'),
            (2, "m", None, None, None, None, T0, '{"y":"1999"}'),
            (2, "m", None, None, None, None, T0, '{"y":"1999"}'),
        ],
    )
    inv = {r["field"]: (r["docs"], r["types"]) for r in D.field_inventory(reqs).collect()}
    assert inv == {
        "y": (2, ["number", "string"]), "n": (1, ["null"]), "o": (1, ["object"]), "l": (1, ["array"]), "b": (1, ["boolean"]),
    }


def test_ttl_seconds(spark):
    df = spark.createDataFrame([("90m",), ("2d",), ("45s",), ("3h",), ("soon",), ("0s",), (None,)], "t string")
    assert [r[0] for r in df.select(D.ttl_seconds(F.col("t"))).collect()] == [5400, 172800, 45, 10800, None, None, None]


def test_json_object_check(spark):
    from logsluice.functions.json_fields import is_json_object

    cases = [
        ('{"a":1}', True), (' {"a":1}\n', True), ("{}", True), ('{"a":{"b":[1,2]}}', True),
        ('{"a":1} xyz', False), ('{"a":1', False), ("[1]", False), ("null", False), ("{'a':1}", False),
        ('{"a":NaN}', False), ("", False), (None, False), ('{"a":1} {"b":2}', False), ('{"a":1},{"b":2}', False),
        ('{"a":1}] {"b":2}', False), ('{"a":1,"a":2}', True), ('{"a":01}', False), ('{"a":1,}', False),
    ]
    df = spark.createDataFrame(cases, "b string, want boolean")
    for got, want in df.select(is_json_object(F.col("b")), "want").collect():
        assert got == want


def test_field_values_keep_their_spelling(spark):
    from logsluice.functions.json_fields import body_fields, body_types

    body = r'{"a":1.10,"b":1e5,"c":"x \" 1.50","d":{"e":2.0,"e":[3.10,"4"]},"f":null,"g":true,"h":"{}","a":"2"}'
    fields, types = spark.createDataFrame([(body,)], "b string").select(body_fields("b"), body_types("b")).first()
    assert fields == {
        "a": "2", "b": "1e5", "c": 'x " 1.50', "d": '{"e":2.0,"e":[3.10,"4"]}', "f": None, "g": "true", "h": "{}"
    }
    assert types == {
        "a": "string", "b": "number", "c": "string", "d": "object", "f": "null", "g": "boolean", "h": "string"
    }


def test_collections_named_by_digits_stay_text(spark, tmp_path):
    from logsluice.plans.doc_collections import doc_write_json, stream_doc_json

    rows = [(1, "007", None, None, None, None, T0, '{"a":1}'), (2, "007", None, None, None, None, T0, '{"a":')]
    _requests(spark, rows).write.parquet(str(tmp_path / "some" / "doc_requests.parquet"))
    _requests(spark, []).write.parquet(str(tmp_path / "none" / "doc_requests.parquet"))
    for job in (doc_write_json, stream_doc_json):
        assert [tuple(r) for r in job(spark, str(tmp_path / "some")).collect()] == [(1, "007", '{"a":1}')]
        assert job(spark, str(tmp_path / "none")).collect() == []
