"""Column expressions on small rows built here, including odd ones."""

from pyspark.sql import functions as F

from logsluice.functions.access_log import is_valid_line, split_fields
from logsluice.functions.cells import cell_int_text, cell_text
from logsluice.functions.ids import message_id
from logsluice.functions.numbers import strict_int
from logsluice.functions.text import url_host, word_tokens
from logsluice.operators.access_log import relay_lines


def test_relay_line_cases(spark):
    # Made-up access-log lines covering markers, commas in the url, empty fields and short lines.
    lines = [
        ("x,h,t,s,d,1,2,,,,,,,u", "h|t|s:1|d:2|u"),
        ("x,<<<!>>>h<<<!>>>,t,s,d,1,2,,,,,,,u", "h|t|s:1|d:2|u"),
        ("x,h,t,s,d,1,2,,,,,,,u?a=1,2,3", "h|t|s:1|d:2|u?a=1"),
        (",,,,,,,,,,,,,", "||:|:|"),
        ("x,h,t,s,d,1,2,,,,,,u", None),
        ("", None),
        (None, None),
    ]
    rows = [("t", 0, i, None, v, None) for i, (v, _) in enumerate(lines)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, timestamp timestamp")
    got = {r["source_offset"]: r["value"] for r in relay_lines(df, "g").collect()}
    want = {i: out for i, (_, out) in enumerate(lines) if out is not None}
    assert got == want


def test_validity_needs_fourteen_parts(spark):
    df = spark.createDataFrame([("a," * 13,), ("a," * 12,), (None,)], "v string")
    got = [r[0] for r in df.select(is_valid_line(split_fields(F.col("v")))).collect()]
    assert got == [True, False, False]


def test_message_id(spark):
    df = spark.createDataFrame([("access", 1, 42)], "topic string, partition int, offset long")
    got = df.select(message_id(F.col("topic"), "g1", F.col("partition"), F.col("offset"))).first()[0]
    assert got == "ef06d99e708fc263415701c765b15ce3|00000000000000000042"
    assert spark.range(1).select(F.md5(F.lit("a"))).first()[0] == "0cc175b9c0f1b6a831c399e269772661"


def test_word_tokens(spark):
    cases = [
        ("a b", ["a", "b"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a b  ", ["a", "b"]),
        ("", [""]),
        ("  ", []),
        ("a\tb", ["a\tb"]),
        ("A b", ["A b"]),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)] + [(99, None)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select("i", word_tokens(F.col("v")).alias("t")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want
    assert got[99] is None
    dropped = {r["i"]: r["t"] for r in df.select("i", word_tokens(F.col("v"), keep_empty=False).alias("t")).collect()}
    assert dropped[1] == ["a", "b"] and dropped[4] == [] and dropped[2] == ["a"]


def test_strict_int(spark):
    df = spark.createDataFrame([("3",), (" 3",), ("+7",), ("-2",), ("2147483648",), ("1a",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(strict_int(F.col("s"))).collect()] == [3, None, 7, -2, None, None, None, None]


def test_url_host(spark):
    urls = [
        ("https://Example.COM/a?b", "example.com"),
        ("http://h:8080/x", "h"),
        ("ftp://x#frag", "x"),
        ("no-scheme/path", None),
        ("https://", ""),
        ("http://a.example/r?u=https://b.example/", "a.example"),
        ("x?y=1://Z", "z"),
    ]
    df = spark.createDataFrame(urls, "u string, h string")
    for u, h in df.select(url_host(F.col("u")), "h").collect():
        assert u == h


def test_cell_decoding(spark):
    rows = [
        ("part", (7).to_bytes(4, "big", signed=True), "7"),
        ("part", (-1).to_bytes(4, "big", signed=True), "-1"),
        ("offset", (2**40 + 5).to_bytes(8, "big", signed=True), str(2**40 + 5)),
        ("offset", b"1234", "1234"),
        ("url", b"caf\xc3\xa9", "café"),
        ("url", b"bad\xff", "bad�"),
        ("url", b"", ""),
    ]
    df = spark.createDataFrame(rows, "q string, v binary, want string")
    from logsluice.operators.wide_table import decoded_value

    for got, want in df.select(decoded_value(F.col("q"), F.col("v")), "want").collect():
        assert got == want
    assert spark.createDataFrame([(b"\xff",)], "v binary").select(cell_text(F.col("v"))).first()[0] == "�"
    assert spark.createDataFrame([(b"12",)], "v binary").select(cell_int_text(F.col("v"), 4)).first()[0] == "12"
