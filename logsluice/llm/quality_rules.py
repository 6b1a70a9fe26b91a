"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit for each rule that failed. A policy is a named set of rules, so a new
policy, or the question what one rule costs, needs only bit operations on the
ledger and no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Length in words of the windows whose repetition is measured.
WINDOW = 8

#: When a document fails a rule. A rule's place in this list is its bit, so new rules go to the end.
RULES: list[tuple[str, str]] = [
    ("too_few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines > 3 AND 2 * n_dup_lines > n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
    ("shouting", "10 * n_exclamations > 3 * n_words"),
]
BASE = ("too_few_words", "repeated_words")
#: The rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": (*BASE, "many_symbols", "repeated_lines", "short_words", "long_words", "shouting"),
}


def mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeated_words(words: str) -> Column:
    """Words inside 8-word windows that occur twice or more in the text."""
    return F.expr(f"""
        CASE WHEN size({words}) < {WINDOW} THEN 0L ELSE
          element_at(transform(array(transform(sequence(0, size({words}) - {WINDOW}),
              i -> xxhash64(slice({words}, i + 1, {WINDOW})))), hashes ->
            CASE WHEN size(array_distinct(hashes)) = size(hashes) THEN 0L ELSE
              element_at(transform(array(sort_array(transform(hashes, (h, i) -> struct(h AS h, i AS i)))), pairs ->
                aggregate(
                  sort_array(transform(
                    filter(pairs, (p, k) -> (k > 0 AND p.h = pairs[k - 1].h)
                        OR (k < size(pairs) - 1 AND p.h = pairs[k + 1].h)),
                    p -> p.i)),
                  struct(0L AS total, 0 AS ends),
                  (seen, at) -> struct(seen.total + at + {WINDOW} - greatest(at, seen.ends) AS total,
                                       at + {WINDOW} AS ends),
                  seen -> seen.total)), 1)
            END), 1)
        END""")


def measurements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the rules look at, one row per document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
        .select("doc_id", "text", F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words("words").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.char_length("text") - F.char_length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        )
    )


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failure bits of every document.

    Words are runs of anything but ASCII white space. A null text has no words.
    Repeated rows each get an entry; other columns are not read.
    """
    bits = " + ".join(f"CAST({test} AS BIGINT) * {1 << bit}" for bit, (_, test) in enumerate(RULES))
    return measurements(docs, id_col, text_col).withColumn("failed_rules", F.expr(bits))


def passes(policy: str) -> Column:
    """Whether a ledger entry passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, the documents it rejects and those that no other rule rejects.

    ``rejected_alone`` is what the corpus would gain without the rule. The ledger
    is first reduced to one count per set of failed rules.
    """
    rules = [(name, 1 << bit) for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    sets = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(
        F.count("*").alias("n")
    )
    named = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in rules)))
    return (
        sets.select("bits", "n", named.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("rejected_alone"),
        )
    )
