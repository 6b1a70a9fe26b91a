"""Document collections: requests to documents, keyed writes, routing, metadata and search.

A document request carries a JSON body. Only bodies that parse as one JSON
object become documents. Field values are handled as text (strings as they
are, numbers in their JSON spelling, nested values as JSON text); the body
itself is also kept as a variant so a store can keep each value's type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsluice.functions.json_fields import body_fields, body_types, is_json_object

# Search tokens: field values lower-cased and split at runs of characters that
# are neither letters nor digits.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"
# Time-to-live text: a positive integer and a unit.
TTL_PATTERN = r"^[0-9]+[smhd]$"
# Seconds per time-to-live unit.
TTL_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request: a request delivered twice (same request_id) counts once.

    Copies of a request are identical rows, so a row-level distinct (a hash
    aggregate, no sort) is exact.
    """
    return requests.distinct()


def with_fields(requests: DataFrame) -> DataFrame:
    """Add ``is_object`` and ``fields`` (field map, null unless the body is one JSON object)."""
    ok = is_json_object(F.col("body"))
    return requests.withColumn("is_object", ok).withColumn(
        "fields", F.when(ok, body_fields(F.col("body")))
    )


def document_id(doc_id: Column, request_id: Column) -> Column:
    """Document id: the request's doc_id verbatim, else the request_id as decimal text."""
    return F.coalesce(doc_id, request_id.cast("string"))


def newest_documents(requests: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Documents of JSON-object requests, newest request per (keys, id) by (written_at, request_id).

    Returns ``keys``, ``id``, ``request_id``, ``written_at``, ``body`` and ``fields``.
    """
    keys = keys or []
    docs = with_fields(requests).where(F.col("is_object")).withColumn(
        "id", document_id(F.col("doc_id"), F.col("request_id"))
    )
    order = F.struct("written_at", "request_id")
    winner = F.max_by(F.struct("request_id", "written_at", "body", "fields"), order)
    return docs.groupBy(*keys, "id").agg(winner.alias("_w")).select(*keys, "id", "_w.*")


def collection(requests: DataFrame, name: str) -> DataFrame:
    """Requests of one collection (filter pushed into the scan)."""
    return requests.where(F.col("collection") == F.lit(name))


def discovered_fields(docs: DataFrame) -> list[str]:
    """Field names seen in any document written, in order of first appearance.

    Like a document store's mapping, the schema holds every field ever
    written to the collection. This is schema discovery: it returns one name
    per distinct field, like the sampling pass of a JSON reader, never
    document rows.
    """
    names = (
        docs.select("request_id", F.posexplode(F.map_keys("fields")).alias("pos", "field"))
        .groupBy("field")
        .agg(F.min(F.struct("request_id", "pos")).alias("first"))
        .orderBy("first")
    )
    return [r["field"] for r in names.collect()]


def as_table(docs: DataFrame, fields: list[str]) -> DataFrame:
    """Documents as a table: ``id`` then one text column per field, null where absent."""
    return docs.select("id", *[F.try_element_at(F.col("fields"), F.lit(f)).alias(f) for f in fields])


def search_tokens(fields: Column) -> Column:
    """Search tokens of a document: every field value as text, lower-cased and split."""
    values = F.concat_ws(" ", F.map_values(fields))
    return F.filter(F.split(F.lower(values), TOKEN_SEPARATOR), lambda t: t != F.lit(""))


def search_term(docs: DataFrame, term: str) -> DataFrame:
    """Documents with a token equal to the lower-cased term."""
    return docs.where(F.array_contains(search_tokens(F.col("fields")), term.lower()))


def search_prefix(docs: DataFrame, prefix: str) -> DataFrame:
    """Documents with a token starting with the lower-cased prefix."""
    p = prefix.lower()
    return docs.where(F.exists(search_tokens(F.col("fields")), lambda t: t.startswith(p)))


def field_inventory(requests: DataFrame) -> DataFrame:
    """Per (collection, field): documents carrying it and the sorted JSON types of its values."""
    objects = with_fields(distinct_requests(requests)).where(F.col("is_object"))
    entries = objects.select(
        "collection", "request_id", F.explode(body_types(F.col("body"))).alias("field", "type")
    )
    return entries.groupBy("collection", "field").agg(
        F.count_distinct("request_id").alias("docs"),
        F.sort_array(F.collect_set("type")).alias("types"),
    )


def keyed_by_field(requests: DataFrame, field: str) -> tuple[DataFrame, DataFrame]:
    """Split requests into documents keyed by a body field and rejected requests.

    A request is rejected when its body is null, not one JSON object, or lacks
    a non-null value of ``field``. Returns (accepted with ``id``, rejected with
    ``reason``).
    """
    r = with_fields(requests).withColumn("id", F.try_element_at(F.col("fields"), F.lit(field)))
    reason = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(~F.col("is_object"), F.lit("not_an_object"))
        .when(F.col("id").isNull(), F.lit(f"missing_{field}"))
    )
    r = r.withColumn("reason", reason)
    return r.where(F.col("reason").isNull()).drop("reason"), r.where(F.col("reason").isNotNull())


def replace_documents(accepted: DataFrame) -> DataFrame:
    """Whole-document replace: newest request per id by (written_at, request_id) gives ``doc``."""
    order = F.struct("written_at", "request_id")
    return accepted.groupBy("id").agg(F.max_by(F.col("fields"), order).alias("doc"))


def routed(requests: DataFrame, field: str, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Target collection per document from a body field: ``prefix + value`` verbatim.

    Returns (routed with ``target``, rejected requests without a routing value).
    """
    accepted, rejected = keyed_by_field(requests, field)
    return accepted.withColumn("target", F.concat(F.lit(prefix), F.col("id"))).drop("id"), rejected


def ttl_seconds(ttl: Column) -> Column:
    """Time-to-live text (``90m``, ``2d``) as seconds; null when absent or invalid."""
    n = F.regexp_extract(ttl, r"^([0-9]+)", 1).try_cast("long")
    unit = F.substring(ttl, -1, 1)
    mult = F.lit(None).cast("long")
    for u, s in TTL_UNIT_SECONDS.items():
        mult = F.when(unit == F.lit(u), F.lit(s)).otherwise(mult)
    return F.when(ttl.rlike(TTL_PATTERN) & (n > 0), n * mult)


def with_meta(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with metadata (id, version, expires_at) and rejected requests.

    Rejected: null doc_id, a body that is not one JSON object, or a ttl that
    is not a positive integer followed by s, m, h or d. expires_at is the write
    time plus the ttl, null without a ttl.
    """
    r = with_fields(requests)
    secs = ttl_seconds(F.col("ttl"))
    reason = (
        F.when(F.col("doc_id").isNull(), F.lit("null_id"))
        .when(~F.col("is_object"), F.lit("not_an_object"))
        .when(F.col("ttl").isNotNull() & secs.isNull(), F.lit("invalid_ttl"))
    )
    expires = F.when(secs.isNotNull(), F.timestamp_micros(F.unix_micros("written_at") + secs * F.lit(1_000_000)))
    r = r.withColumn("reason", reason).withColumn("expires_at", expires).withColumn("id", F.col("doc_id"))
    return r.where(F.col("reason").isNull()).drop("reason"), r.where(F.col("reason").isNotNull())


def live_versions(accepted: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Winner per id (highest version, null lowest; ties to the later write), kept when not expired.

    An expired winner hides its id: older versions never come back.
    """
    order = F.struct(
        F.col("version").isNotNull(), F.coalesce(F.col("version"), F.lit(0)), F.col("written_at"), F.col("request_id")
    )
    winners = accepted.groupBy("id").agg(
        F.max_by(F.struct("version", "fields", "expires_at"), order).alias("_w")
    ).select("id", "_w.*")
    live = winners.where(F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of)))
    return live.select(
        "id",
        "version",
        F.try_element_at(F.col("fields"), F.lit("iata")).alias("iata"),
        F.try_element_at(F.col("fields"), F.lit("name")).alias("name"),
        "expires_at",
    )


def generated_ids(run_id: str) -> Column:
    """A generated document id, unique per request and stable within a run (so a retried task rewrites it)."""
    return F.md5(F.concat(F.lit(run_id), F.lit("|"), F.col("request_id").cast("string")))
