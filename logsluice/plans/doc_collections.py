"""Document collections built from write requests: reads, searches and replay-safe writes.

A collection is stored as a keyed table of documents (id, request, write time,
body text and the body as a variant, which keeps each value's JSON type).
Every write lands in its own batch partition, so a replayed batch rewrites
itself; documents written under the same id replace each other on read, the
way a document store replaces a document written under an existing id.

The streaming jobs read the request table as a stream and write each
micro-batch with the same operators as the batch jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.functions.json_fields import body_variant
from logsluice.operators import documents as D
from logsluice.operators.keyed import newest_per_key, read_batches, write_batch
from logsluice.schemas import DOC_REQUESTS
from logsluice.sources.streams import table_stream
from logsluice.sources.tables import read_table
from logsluice.streaming.runner import drain

UTC = dt.timezone.utc
# Time at which live documents are read back.
AS_OF = dt.datetime(2026, 3, 9, tzinfo=UTC)
# Search parameters of the term and prefix searches.
SEARCH_TERM = "023"
SEARCH_PREFIX = "qx"
PREFIX_HITS = 10
ROUTE_PREFIX = "media-"
# Declared field order of the trips collection; fields first seen later are appended.
TRIP_FIELDS = ["deptid", "departure", "arrival", "participants", "reason", "note", "label"]

JSON_OBJECT_REQUESTS_SQL = """
SELECT * FROM doc_requests WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

NEWEST_DOCUMENTS_SQL = f"""
SELECT collection, coalesce(doc_id, CAST(request_id AS VARCHAR)) AS id,
       arg_max(body, (written_at, request_id)) AS body
FROM ({JSON_OBJECT_REQUESTS_SQL}) GROUP BY ALL
"""

DOC_SCAN_SQL = f"""
SELECT id, json_extract_string(body, '$.deptid') AS deptid, json_extract_string(body, '$.departure') AS departure,
       json_extract_string(body, '$.arrival') AS arrival, json_extract_string(body, '$.participants') AS participants,
       json_extract_string(body, '$.reason') AS reason, json_extract_string(body, '$.note') AS note,
       json_extract_string(body, '$.label') AS label
FROM ({NEWEST_DOCUMENTS_SQL}) WHERE collection = 'trips'
"""

DOC_SCAN_MAPS_SQL = f"""
SELECT collection, id, json_transform(body, '"MAP(VARCHAR, VARCHAR)"') AS fields FROM ({NEWEST_DOCUMENTS_SQL})
"""

DOC_COUNTS_SQL = f"""
SELECT collection, count(*) AS documents FROM ({NEWEST_DOCUMENTS_SQL}) GROUP BY ALL
"""

DOC_SCAN_JSON_SQL = f"""
SELECT id, body AS json FROM ({NEWEST_DOCUMENTS_SQL}) WHERE collection = 'airports'
"""

DOC_SEARCH_TERM_SQL = f"""
WITH d AS (SELECT id, body, regexp_split_to_array(lower(array_to_string(
             map_values(json_transform(body, '"MAP(VARCHAR, VARCHAR)"')), ' ')), '[^\\p{{L}}\\p{{N}}]+') AS tokens
           FROM ({NEWEST_DOCUMENTS_SQL}) WHERE collection = 'companies')
SELECT id, json_extract_string(body, '$.companyname') AS companyname FROM d WHERE list_contains(tokens, '023')
"""

DOC_SQL_VIEW_SQL = f"""
SELECT id, json_extract_string(body, '$.areacode') AS areacode, json_extract_string(body, '$.code') AS code,
       json_extract_string(body, '$.companyname') AS companyname
FROM ({NEWEST_DOCUMENTS_SQL}) WHERE collection = 'companies'
"""

DOC_FIELD_INVENTORY_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, collection, body FROM ({JSON_OBJECT_REQUESTS_SQL})),
e AS (SELECT collection, request_id, unnest(map_entries(json_transform(body, '"MAP(VARCHAR, JSON)"'))) AS kv FROM r),
t AS (SELECT collection, request_id, kv.key AS field,
             CASE coalesce(json_type(kv.value), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                  WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                  ELSE 'number' END AS type FROM e)
SELECT collection, field, count(DISTINCT request_id) AS docs, list_sort(list(DISTINCT type)) AS types FROM t GROUP BY ALL
"""

DOC_UPSERT_SQL = f"""
WITH r AS (SELECT *, json_extract_string(body, '$.deptid') AS deptid FROM ({JSON_OBJECT_REQUESTS_SQL})
           WHERE collection = 'trips')
SELECT deptid AS id, json_transform(arg_max(body, (written_at, request_id)), '"MAP(VARCHAR, VARCHAR)"') AS doc
FROM r WHERE deptid IS NOT NULL GROUP BY deptid
"""

DOC_WRITE_JSON_SQL = f"""
SELECT DISTINCT request_id, collection, body FROM ({JSON_OBJECT_REQUESTS_SQL})
"""

DOC_ROUTE_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, body FROM ({JSON_OBJECT_REQUESTS_SQL}) WHERE collection = 'media')
SELECT request_id, 'media-' || json_extract_string(body, '$.media_type') AS target,
       json_extract_string(body, '$.title') AS title, json_extract_string(body, '$.year') AS year
FROM r WHERE json_extract_string(body, '$.media_type') IS NOT NULL
"""

DOC_WRITE_META_SQL = f"""
WITH r AS (SELECT *, CASE WHEN ttl IS NULL THEN NULL
                          WHEN regexp_full_match(ttl, '[0-9]+[smhd]') AND CAST(regexp_extract(ttl, '^([0-9]+)', 1) AS BIGINT) > 0
                          THEN CAST(regexp_extract(ttl, '^([0-9]+)', 1) AS BIGINT) *
                               CASE right(ttl, 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END
                     END AS secs
           FROM ({JSON_OBJECT_REQUESTS_SQL}) WHERE collection = 'airports' AND doc_id IS NOT NULL),
a AS (SELECT * FROM r WHERE ttl IS NULL OR secs IS NOT NULL),
w AS (SELECT doc_id AS id, arg_max((version, body, written_at, secs),
             (version IS NOT NULL, coalesce(version, 0), written_at, request_id)) AS win FROM a GROUP BY doc_id),
x AS (SELECT id, win[1] AS version, win[2] AS body,
             make_timestamp(epoch_us(win[3]) + win[4] * 1000000) AS expires_at FROM w)
SELECT id, version, json_extract_string(body, '$.iata') AS iata, json_extract_string(body, '$.name') AS name, expires_at
FROM x WHERE expires_at IS NULL OR expires_at > TIMESTAMP '2026-03-09 00:00:00'
"""

STREAM_DOC_UPSERT_SQL = DOC_UPSERT_SQL
STREAM_DOC_JSON_SQL = DOC_WRITE_JSON_SQL
STREAM_DOC_ROUTE_SQL = DOC_ROUTE_SQL
STREAM_DOC_META_SQL = DOC_WRITE_META_SQL


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_requests")


def _no_requests(spark: SparkSession) -> DataFrame:
    """An empty batch of requests: writers applied to it give the shape of what they write."""
    return spark.createDataFrame([], DOC_REQUESTS)


def _request_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, root, "doc_requests", DOC_REQUESTS, max_files_per_trigger)


# Reads -------------------------------------------------------------------------------------------


def doc_scan(
    spark: SparkSession, root: str, name: str = "trips", declared: list[str] | None = None
) -> DataFrame:
    """A collection as a table whose text columns are discovered from its documents.

    Columns are the ``declared`` fields in their order (an explicit mapping,
    the trips fields by default), then any other field seen in a written
    document, in order of first appearance.
    """
    declared = TRIP_FIELDS if declared is None and name == "trips" else (declared or [])
    requests = D.collection(_requests(spark, root), name)
    written = D.with_fields(requests).where(F.col("is_object"))
    fields = declared + [f for f in D.discovered_fields(written) if f not in declared]
    return D.as_table(D.newest_documents(requests), fields)


def doc_scan_maps(spark: SparkSession, root: str) -> DataFrame:
    """Every document of every collection as (collection, id, field map)."""
    return D.newest_documents(_requests(spark, root), ["collection"]).select("collection", "id", "fields")


def doc_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of documents per collection."""
    return doc_scan_maps(spark, root).groupBy("collection").agg(F.count("*").alias("documents"))


def doc_scan_json(spark: SparkSession, root: str, name: str = "airports") -> DataFrame:
    """A collection as (id, JSON text) pairs."""
    return D.newest_documents(D.collection(_requests(spark, root), name)).select("id", F.col("body").alias("json"))


def doc_search_term(
    spark: SparkSession, root: str, name: str = "companies", term: str = SEARCH_TERM, field: str = "companyname"
) -> DataFrame:
    """Documents with the term as a token in any field; only ``field`` is returned."""
    docs = D.newest_documents(D.collection(_requests(spark, root), name))
    return D.search_term(docs, term).select("id", F.try_element_at("fields", F.lit(field)).alias(field))


def doc_search_prefix(
    spark: SparkSession, root: str, name: str = "airports", prefix: str = SEARCH_PREFIX, n: int = PREFIX_HITS
) -> DataFrame:
    """Up to ``n`` documents with a token starting with the prefix (lowest ids first)."""
    docs = D.newest_documents(D.collection(_requests(spark, root), name))
    hits = D.search_prefix(docs, prefix).select(
        "id",
        F.try_element_at("fields", F.lit("iata")).alias("iata"),
        F.try_element_at("fields", F.lit("name")).alias("name"),
    )
    return hits.orderBy("id").limit(n)


def doc_sql_view(spark: SparkSession, root: str, name: str = "companies", view: str = "companies") -> DataFrame:
    """Register a collection as a temporary view and select all of it in SQL.

    Filters of later queries on the view reach the request scan through
    Catalyst (``collection`` is pushed into Parquet).
    """
    docs = D.newest_documents(D.collection(_requests(spark, root), name))
    D.as_table(docs, ["areacode", "code", "companyname"]).createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, areacode, code, companyname FROM {view}")


def doc_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each collection with document counts and JSON types."""
    return D.field_inventory(_requests(spark, root))


# Batch writes ------------------------------------------------------------------------------------


def _object_requests(requests: DataFrame) -> DataFrame:
    return D.with_fields(D.distinct_requests(requests)).where(F.col("is_object"))


def doc_append(spark: SparkSession, root: str, name: str = "companies") -> DataFrame:
    """Append company requests as new documents with generated ids; return what was written."""
    run = new_run_dir(spark, "doc_append")
    run_id = uuid.uuid4().hex
    docs = _object_requests(D.collection(_requests(spark, root), name))
    out = docs.select(
        D.generated_ids(run_id).alias("id"),
        "request_id",
        *[F.try_element_at("fields", F.lit(f)).alias(f) for f in ("areacode", "code", "companyname")],
        body_variant(F.col("body"), F.col("fields")).alias("doc"),
    )
    out.write.mode("append").parquet(f"{run}/{name}")
    return spark.read.parquet(f"{run}/{name}").select("id", "request_id", "areacode", "code", "companyname")


def _map_documents(requests: DataFrame, run_id: str) -> DataFrame:
    docs = _object_requests(requests)
    return docs.select(
        D.generated_ids(run_id).alias("id"), "request_id", "fields", body_variant(F.col("body"), F.col("fields")).alias("doc")
    )


def doc_append_maps(spark: SparkSession, root: str, name: str = "misc") -> DataFrame:
    """Append documents with differing fields and value types to one collection.

    Each document keeps its body as a variant (value types kept) and as a
    text map; the collection's schema is the union of all field names.
    """
    run = new_run_dir(spark, "doc_append_maps")
    _map_documents(D.collection(_requests(spark, root), name), uuid.uuid4().hex).write.mode("append").parquet(
        f"{run}/{name}"
    )
    return spark.read.parquet(f"{run}/{name}").select("id", "request_id", "fields")


def doc_upsert(spark: SparkSession, root: str, name: str = "trips", field: str = "deptid") -> DataFrame:
    """Write trip documents under the id in ``field``; the newest request replaces the whole document."""
    run = new_run_dir(spark, "doc_upsert")
    accepted, rejected = D.keyed_by_field(D.collection(_requests(spark, root), name), field)
    rejected.select("request_id", "reason").write.parquet(f"{run}/rejected")
    docs = accepted.select("id", "request_id", "written_at", "fields")
    write_batch(docs, f"{run}/{name}", 0)
    return D.replace_documents(read_batches(spark, f"{run}/{name}", like=docs))


def doc_write_json(spark: SparkSession, root: str) -> DataFrame:
    """Write each valid JSON-object body to its collection; quarantine the rest."""
    run = new_run_dir(spark, "doc_write_json")
    reqs = D.with_fields(D.distinct_requests(_requests(spark, root))).persist()
    try:
        reqs.where(~F.col("is_object")).select("request_id", "collection", "body").write.parquet(f"{run}/quarantine")
        valid = reqs.where(F.col("is_object")).select("request_id", "collection", "body")
        valid.write.partitionBy("collection").parquet(f"{run}/collections")
    finally:
        reqs.unpersist()
    # With its schema given, a collection named 007 stays text.
    return spark.read.schema(valid.schema).parquet(f"{run}/collections").select("request_id", "collection", "body")


def doc_route(spark: SparkSession, root: str, name: str = "media", field: str = "media_type") -> DataFrame:
    """Write media documents to the collection named by their ``media_type``; report unroutable requests."""
    run = new_run_dir(spark, "doc_route")
    reqs = _object_requests(D.collection(_requests(spark, root), name))
    routed, rejected = D.routed(reqs, field, ROUTE_PREFIX)
    rejected.select("request_id", "reason").write.parquet(f"{run}/rejected")
    rows = _route_rows(routed)
    rows.write.partitionBy("target").parquet(f"{run}/collections")
    written = spark.read.schema(rows.schema).parquet(f"{run}/collections")
    return written.select("request_id", "target", "title", "year")


def _route_rows(routed: DataFrame) -> DataFrame:
    return routed.select(
        "request_id",
        "target",
        F.try_element_at("fields", F.lit("title")).alias("title"),
        F.try_element_at("fields", F.lit("year")).alias("year"),
    )


def doc_write_meta(spark: SparkSession, root: str, name: str = "airports", as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write airport documents with id, version and TTL metadata; read back the live set."""
    run = new_run_dir(spark, "doc_write_meta")
    accepted, rejected = D.with_meta(D.collection(_requests(spark, root), name))
    rejected.select("request_id", "reason").write.parquet(f"{run}/rejected")
    _meta_rows(accepted).write.parquet(f"{run}/{name}")
    return D.live_versions(spark.read.parquet(f"{run}/{name}"), as_of)


def _meta_rows(accepted: DataFrame) -> DataFrame:
    return accepted.select("id", "request_id", "written_at", "version", "ttl", "expires_at", "fields")


# Streaming writes --------------------------------------------------------------------------------


def _stream_batches(
    spark: SparkSession, root: str, job: str, write, max_files: int | None = None, target: str | None = None
) -> str:
    """Run ``write(batch, batch_id, run)`` for every micro-batch of the request stream.

    Called again with the same ``target`` folder, a job takes only what its
    checkpoint there has not seen.
    """
    run = target or new_run_dir(spark, job)
    drain(
        _request_stream(spark, root, max_files).writeStream.foreachBatch(lambda df, bid: write(df, bid, run)),
        f"{run}/checkpoint",
    )
    return run


def stream_doc_append(spark: SparkSession, root: str, name: str = "misc", target: str | None = None) -> DataFrame:
    """Append map documents of every micro-batch; ids are stable per request, so a replay rewrites them."""
    run_id = target or uuid.uuid4().hex

    def write(batch: DataFrame, batch_id: int, run: str) -> None:
        write_batch(_map_documents(D.collection(batch, name), run_id), f"{run}/{name}", batch_id)

    run = _stream_batches(spark, root, "stream_doc_append", write, target=target)
    like = _map_documents(_no_requests(spark), run_id)
    return newest_per_key(read_batches(spark, f"{run}/{name}", like=like), ["id"], ["batch_id"]).select(
        "id", "request_id", "fields"
    )


def stream_doc_upsert(
    spark: SparkSession,
    root: str,
    name: str = "trips",
    field: str = "deptid",
    max_files_per_trigger: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert trip documents by ``deptid`` for every micro-batch; the newest request wins across batches."""

    def write(batch: DataFrame, batch_id: int, run: str) -> None:
        accepted, rejected = D.keyed_by_field(D.collection(batch, name), field)
        write_batch(rejected.select("request_id", "reason"), f"{run}/rejected", batch_id)
        write_batch(accepted.select("id", "request_id", "written_at", "fields"), f"{run}/{name}", batch_id)

    run = _stream_batches(spark, root, "stream_doc_upsert", write, max_files_per_trigger, target)
    like = D.keyed_by_field(_no_requests(spark), field)[0].select("id", "request_id", "written_at", "fields")
    return D.replace_documents(read_batches(spark, f"{run}/{name}", like=like))


def stream_doc_json(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate and write JSON bodies of every micro-batch; invalid bodies are quarantined."""

    def write(batch: DataFrame, batch_id: int, run: str) -> None:
        reqs = D.with_fields(D.distinct_requests(batch))
        write_batch(reqs.where(~F.col("is_object")).select("request_id", "collection", "body"), f"{run}/quarantine", batch_id)
        write_batch(
            reqs.where(F.col("is_object")).select("request_id", "collection", "body"),
            f"{run}/collections",
            batch_id,
            partition_by=["collection"],
        )

    run = _stream_batches(spark, root, "stream_doc_json", write, target=target)
    written = read_batches(spark, f"{run}/collections", like=_no_requests(spark).select("request_id", "collection", "body"))
    return newest_per_key(written, ["request_id"], ["batch_id"]).select("request_id", "collection", "body")


def stream_doc_route(
    spark: SparkSession, root: str, name: str = "media", field: str = "media_type", target: str | None = None
) -> DataFrame:
    """Route media documents of every micro-batch to per-type collections."""

    def write(batch: DataFrame, batch_id: int, run: str) -> None:
        routed, rejected = D.routed(_object_requests(D.collection(batch, name)), field, ROUTE_PREFIX)
        write_batch(rejected.select("request_id", "reason"), f"{run}/rejected", batch_id)
        write_batch(_route_rows(routed), f"{run}/collections", batch_id, partition_by=["target"])

    run = _stream_batches(spark, root, "stream_doc_route", write, target=target)
    like = _route_rows(D.routed(_object_requests(_no_requests(spark)), field, ROUTE_PREFIX)[0])
    written = read_batches(spark, f"{run}/collections", like=like)
    return newest_per_key(written, ["request_id"], ["batch_id"]).select("request_id", "target", "title", "year")


def stream_doc_meta(
    spark: SparkSession,
    root: str,
    name: str = "airports",
    as_of: dt.datetime = AS_OF,
    max_files_per_trigger: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write airport documents with metadata for every micro-batch; read back the live set."""

    def write(batch: DataFrame, batch_id: int, run: str) -> None:
        accepted, rejected = D.with_meta(D.collection(batch, name))
        write_batch(rejected.select("request_id", "reason"), f"{run}/rejected", batch_id)
        write_batch(_meta_rows(accepted), f"{run}/{name}", batch_id)

    run = _stream_batches(spark, root, "stream_doc_meta", write, max_files_per_trigger, target)
    like = _meta_rows(D.with_meta(_no_requests(spark))[0])
    return D.live_versions(read_batches(spark, f"{run}/{name}", like=like), as_of)
