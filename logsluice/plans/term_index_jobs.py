"""A term index of document collections that follows every write.

``target``/documents holds the tokens of each document, ``target``/terms the index:
one row per collection, token and document that has or had the token. Both are merged
load by load, so a load that is repeated after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.functions.time import utc_day
from logsluice.operators.documents import newest_documents, search_tokens
from logsluice.operators.merge import MergedTable
from logsluice.plans.doc_collections import NEWEST_DOCUMENTS_SQL
from logsluice.plans.group_jobs import EPOCH
from logsluice.sources.tables import read_table

DOCUMENT = ["collection", "id"]
TERM = ["collection", "token", "id"]
#: Parts that each of the two tables is split into; fixed from the first load on, so choose more for large collections.
PARTS = 16

DOC_TERM_INDEX_SQL = f"""
SELECT DISTINCT collection, token, id
FROM (SELECT collection, id, unnest(regexp_split_to_array(lower(array_to_string(
               map_values(json_transform(body, '"MAP(VARCHAR, VARCHAR)"')), ' ')), '[^\\p{{L}}\\p{{N}}]+')) AS token
      FROM ({NEWEST_DOCUMENTS_SQL}))
WHERE token <> ''
"""


def term_table(spark: SparkSession, target: str) -> MergedTable:
    """The index with all its rows; ``present`` is false where a document has lost the token."""
    like = spark.createDataFrame([], "collection string, token string, id string, present boolean")
    return MergedTable(f"{target}/terms", like, TERM, PARTS)


def index_requests(spark: SparkSession, requests: DataFrame, target: str, load: int) -> None:
    """Apply write requests that are newer than all before them, and bring the index up to date.

    Only tokens that a document gains or loses go into the index.
    """
    like = spark.createDataFrame([], "collection string, id string, tokens array<string>")
    documents = MergedTable(f"{target}/documents", like, DOCUMENT, PARTS)
    tokens = F.array_sort(F.array_distinct(search_tokens(F.col("fields"))))
    written = newest_documents(requests, ["collection"]).select(*DOCUMENT, tokens.alias("tokens")).persist()
    try:
        old = documents.rows(load).withColumnRenamed("tokens", "old")
        both = written.join(old, DOCUMENT, "left").withColumn("old", F.coalesce("old", F.array().cast("array<string>")))
        gained = both.select(*DOCUMENT, F.explode(F.array_except("tokens", "old")).alias("token"), F.lit(True).alias("present"))
        lost = both.select(*DOCUMENT, F.explode(F.array_except("old", "tokens")).alias("token"), F.lit(False).alias("present"))
        term_table(spark, target).merge(gained.union(lost), load)
        documents.merge(written, load)
    finally:
        written.unpersist()


def indexed_terms(spark: SparkSession, target: str) -> DataFrame:
    """(collection, token, id) of every document's present tokens."""
    return term_table(spark, target).rows().where("present").select(*TERM)


def search_index(spark: SparkSession, target: str, collection: str, term: str, prefix: bool = False) -> DataFrame:
    """Ids of the documents with a token equal to ``term``, or starting with it, in any case.

    No document is read. The index is sorted by token, so the filter passes over most of it.
    """
    token = F.col("token")
    match = token.startswith(term.lower()) if prefix else token == term.lower()
    found = indexed_terms(spark, target).where((F.col("collection") == collection) & match).select("id")
    return found.distinct() if prefix else found


def doc_term_index(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply all document requests in one load per day, indexing after each; returns the index."""
    target = target or new_run_dir(spark, "doc_term_index")
    requests = read_table(spark, root, "doc_requests")
    for row in requests.select(utc_day(F.col("written_at")).alias("day")).distinct().orderBy("day").collect():
        begin = dt.datetime.combine(row["day"], dt.time(), dt.timezone.utc)
        # Bounds on the column itself reach the scan.
        day = (F.col("written_at") >= F.lit(begin)) & (F.col("written_at") < F.lit(begin + dt.timedelta(days=1)))
        index_requests(spark, requests.where(day), target, (row["day"] - EPOCH).days)
    return indexed_terms(spark, target)
