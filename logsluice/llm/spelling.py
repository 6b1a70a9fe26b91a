"""Spelling variants: words that differ in one letter, grouped under the most frequent form.

All words form a trie, stored as a table of nodes with the letters that follow
them. Every word walks down that trie, one level for all words at a time, as
states (word, position, node, edits): a state may follow the word's own letters,
and once it may take another letter or leave one out. States that reach the end
of a word with one edit have found a neighbour.

A word enters the trie twice, forwards and backwards, and each way starts behind
the half that it has to share with its neighbour. The crowded top of the trie is
never searched, and no node is a hot key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.llm.stored import stored

#: Marks the end of a word in the trie.
END = "\0"
#: Letters behind an edge by which a state tells whether it can go on there.
AHEAD = 3
#: Words with more letters are compared by hashes, so that their length does not set the number of levels.
LONGEST = 48


def word_counts(
    docs: DataFrame, least_letters: int = 5, least_count: int = 3, text_col: str = "text", letters: str = "A-Za-zÀ-ÿ"
) -> DataFrame:
    """(word, n) of the runs of ``letters`` in all texts that are long and frequent enough; A-Z is lower-cased."""
    text = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{letters}]{{{least_letters},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _walks(words: DataFrame) -> DataFrame:
    """(path, start): each word both ways, marked at both ends, and how much of it a neighbour has to share."""
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    ways = F.array(
        F.struct(F.concat(F.lit(">"), "word", F.lit(END)).alias("path"), (half + 1).alias("start")),
        F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit(END)).alias("path"), (size - half + 1).alias("start")),
    )
    return words.select(F.explode(ways).alias("walk")).select("walk.*")


def _letters(position: Column, count: int = 1) -> Column:
    """Letters of ``path`` from a position, counted from 0; fewer at its end."""
    return F.substring("path", position + 1, F.lit(count))


def _trie(walks: DataFrame) -> DataFrame:
    """(depth, node, letter, ahead): the letters behind each node, with the few letters that follow each.

    A node is named by the letters that lead to it.
    """
    # A neighbour may be a letter shorter, so its walk may start a letter earlier.
    places = F.sequence(F.col("start") - 1, F.char_length("path") - 1)
    depth = F.col("depth")
    steps = walks.select("path", F.explode(places).alias("depth"))
    node = F.substring("path", F.lit(1), depth)
    return steps.select(
        depth, node.alias("node"), _letters(depth).alias("letter"), _letters(depth + 1, AHEAD).alias("ahead")
    ).distinct()


def _walked_pairs(words: DataFrame) -> DataFrame:
    """(a, b): words of which b is a with one letter replaced or left out."""
    spark = words.sparkSession
    walks = stored(_walks(words), "walks")
    first, last = walks.agg(F.min("start"), F.max(F.char_length("path"))).first()
    if first is None:
        return spark.createDataFrame([], "a string, b string")
    folder = f"{new_run_dir(spark, 'llm')}/spelling"
    _trie(walks).write.partitionBy("depth").parquet(f"{folder}/trie")
    trie = spark.read.schema("node string, letter string, ahead string, depth int").parquet(f"{folder}/trie")
    shape = "path string, position int, node string, edits int"
    edited = spark.createDataFrame([], shape)
    position, own = F.col("position"), _letters(F.col("position"))
    for depth in range(first, last):
        # Without an edit, a word is at the node of its own letters.
        exact = walks.filter((F.col("start") <= depth) & (F.char_length("path") > depth + 1)).select(
            "path", F.lit(depth).alias("position"), F.substring("path", 1, depth).alias("node"), F.lit(0).alias("edits")
        )
        # Of equal letters in a row, only the last one is left out.
        left_out = exact.filter(own != _letters(position + 1)).select("path", position + 1, "node", F.lit(1))
        edges = trie.filter(F.col("depth") == depth).drop("depth")
        moved = (
            edited.union(exact).union(left_out)
            .withColumn("ahead", _letters(position + 1, AHEAD))
            .join(edges.hint("shuffle_hash"), ["node", "ahead"])
            .filter((F.col("letter") == own) == (F.col("edits") == 1))
            .select("path", (position + 1).alias("position"), F.concat("node", "letter").alias("node"), F.lit(1).alias("edits"))
        )
        level = f"{folder}/states/level={depth}"
        moved.write.parquet(level)
        edited = spark.read.schema(shape).parquet(level).filter(~F.col("node").endswith(END))
    found = spark.read.schema(shape).parquet(f"{folder}/states").filter(F.col("node").endswith(END))

    def word(path: str) -> Column:
        letters = F.substring(path, F.lit(2), F.char_length(path) - 2)
        return F.when(F.col(path).startswith(">"), letters).otherwise(F.reverse(letters))

    return found.select(word("path").alias("a"), word("node").alias("b"))


def _long_pairs(words: DataFrame) -> DataFrame:
    """The same pairs for long words: both give the same hash without the letter in question."""

    def keys(batches):
        base = np.uint64(0x9E3779B97F4A7C15)
        back = np.uint64(pow(int(base), -1, 1 << 64))
        for batch in batches:
            for word in batch.column(0).to_pylist():
                codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
                terms = codes * np.multiply.accumulate(np.full(len(codes), base))
                before = np.cumsum(terms) - terms
                # Letters behind the one left out move forward by one place.
                without = np.unique(before + (terms.sum() - before - terms) * back)
                hashes = np.append(without, terms.sum()).astype(np.int64)
                whole = np.arange(len(hashes)) == len(hashes) - 1
                yield pa.record_batch([pa.array([word] * len(hashes)), pa.array(hashes), pa.array(whole)], ["word", "key", "whole"])

    hashed = stored(words.select("word").mapInArrow(keys, "word string, key long, whole boolean"), "long_words")
    a = hashed.filter("NOT whole").select("key", F.col("word").alias("a"))
    b = hashed.select("key", F.col("word").alias("b"))
    return a.join(b, "key").filter((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): both ways, all pairs of ``words`` (word) that one inserted, deleted or replaced letter separates.

    Words are distinct, not null, and do not hold a null character.
    """
    # A neighbour of a long word may be just short enough for the trie, so lengths overlap.
    size = F.char_length("word")
    pairs = _walked_pairs(words.filter(size <= LONGEST)).union(_long_pairs(words.filter(size >= LONGEST)))
    return pairs.union(pairs.select("b", "a")).distinct().toDF("word", "near")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of ``forms`` (word, form) lead in the end; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", "root", "next"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Group ``words`` (word, n) with the more frequent words next to them.

    Returns (word, form, root, n, n_near, form_n) for every word. ``form`` is the most
    frequent of its ``n_near`` neighbours, the first in code-point order on ties, if it
    occurs at least ``times`` as often, else null. ``root`` is where the forms lead from
    word to word, or the word itself. ``times`` has to be above 1. Repeated words are
    an error of the caller; an empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).join(known, "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    leads = F.coalesce(-F.col("best.n") >= times * F.col("n"), F.lit(False))
    table = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(leads, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.n")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(table.filter("form IS NOT NULL"))
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
