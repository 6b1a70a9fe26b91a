"""Prepare a corpus for language-model training, from raw documents to packed sequences.

Each stage reads what the stage before it wrote and works on all of it. ``run``
takes the ``documents`` table through all stages:

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsluice.llm import exact_dedup, near_dedup, packing, pseudonyms, toxicity
from logsluice.llm.jobs import pseudonym_key, tokenizer_file
from logsluice.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.7 or more."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of texts that are equal but for white space."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each class of documents that share 80% of their five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put pseudonyms in place of personal values."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take ``documents`` through all stages; each result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
