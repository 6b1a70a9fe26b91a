"""The corpus operators applied to stored tables: each job takes (spark, root).

``root`` holds ``documents.parquet`` (doc_id, text, source, ...) and, for toxicity,
``labels.parquet`` (doc_id, toxic). Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsluice.llm import curve_shards, exact_dedup, line_dedup, near_dedup, packing, piece_codec, pseudonyms, quality_rules
from logsluice.llm import token_counts, token_files, toxicity
from logsluice.llm.stored import stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key in ``spark.logsluice.pseudonymKey``, or a new one, which links values within this run only."""
    key = spark.conf.get("spark.logsluice.pseudonymKey", None)
    return key.encode()[:64] if key else secrets.token_bytes(32)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document, or each piece of a long one, lies in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of each document, whether the base rules reject it and whether the policy keeps it."""
    ledger = quality_rules.rule_ledger(_table(spark, root, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"),
        "failed_rules",
    )


def texts_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that five or more sources share."""
    return line_dedup.drop_widespread_lines(_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles overlap by 80% or more."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), words=4)


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Texts with pseudonyms in place of personal values, and how many each had."""
    replaced = pseudonyms.pseudonymised(F.col("text"), pseudonym_key(spark))
    return _table(spark, root, "documents").select("doc_id", replaced.alias("r")).select("doc_id", "r.*")


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which row stays of each group of texts that are equal but for white space."""
    return exact_dedup.exact_copies(_table(spark, root, "documents"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each text, and whether they decode to the same text."""
    docs, model = _table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model")
    return piece_codec.encoded_and_decoded(docs, model)


def toxicity_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document by a model that never saw the labels of the held-out third."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels"))
    return toxicity.toxicity_scores(docs, model).select("doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each text and whether it exceeds 1024 tokens."""
    return token_counts.token_counts(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_file_records(spark: SparkSession, root: str) -> DataFrame:
    """Encode the documents to binary record files and describe what reading them back gives."""
    return token_files.token_file_digests(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of each document when 16 shards follow a curve through source, language and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size, crc = F.octet_length(text).cast("long") + 1, F.crc32(text)
    docs = _table(spark, root, "documents").select(
        "doc_id", size.alias("size"), crc.alias("text_crc32"), "source", "lang", "n_chars"
    )
    # Stored first, since the ordering reads its input more than once.
    placed = curve_shards.curve_shards(stored(docs, "documents"), ["source", "lang", "n_chars"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
