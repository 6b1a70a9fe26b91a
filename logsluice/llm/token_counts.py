"""Token counts by merging all words of a batch at once, in arrays.

Byte-pair encoding applies, again and again, the lowest-ranked merge that a word
holds. Here all words of a batch lie in one array of symbols, and each round
applies every word's lowest-ranked pair at the same time. What survives when no
pair is left are the tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsluice.llm.words import WordTable

#: How byte-level BPE files split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others take the code points from
    256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ArrayMerger:
    """Byte-level BPE of a ``tokenizers`` file over batches of strings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, shape = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or shape.get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path}: not a plain byte-level BPE")
        vocab = model["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.split = regex.compile(SPLIT)
        self.byte_ids = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.width = max(vocab.values()) + 1 + len(self.special)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge sequences that lie one after another; sizes has no zeros."""
        owner = np.repeat(np.arange(len(sizes)), sizes)
        done_symbols, done_owner = [], []
        while len(symbols):
            rank = np.full(len(symbols), NO_PAIR, np.int32)
            inside = np.flatnonzero(owner[:-1] == owner[1:])
            rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[begins, len(owner)])
            best = np.repeat(np.minimum.reduceat(rank, begins), lengths)
            ended = best == NO_PAIR
            done_symbols.append(symbols[ended])
            done_owner.append(owner[ended])
            hit = (rank == best) & ~ended
            # Of overlapping pairs of one symbol, the first, third, ... merge.
            at = np.arange(len(hit))
            head = hit & ~np.r_[False, hit[:-1]]
            hit &= (at - np.maximum.accumulate(np.where(head, at, 0))) % 2 == 0
            symbols = np.where(hit, self.made[np.where(hit, rank, 0)], symbols)
            stays = ~ended & ~np.r_[False, hit[:-1]]
            symbols, owner = symbols[stays], owner[stays]
        owners = np.concatenate(done_owner) if done_owner else owner
        flat = np.concatenate(done_symbols) if done_symbols else symbols
        return flat[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(sizes))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many strings in a row, and how many each has."""
        pieces: list[bytes] = []
        per_word, fixed = [], {}
        for word in words:
            before, start = len(pieces), 0
            for found in self.specials.finditer(word):
                pieces += [x.encode() for x in self.split.findall(word[start : found.start()])]
                fixed[len(pieces)] = self.special[found.group()]
                pieces.append(b"\0")
                start = found.end()
            pieces += [x.encode() for x in self.split.findall(word[start:])]
            per_word.append(len(pieces) - before)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        if fixed:
            symbols[(np.cumsum(sizes) - sizes)[list(fixed)]] = list(fixed.values())
        ids, left = self.merge(symbols, sizes)
        total = np.r_[0, np.cumsum(left)]
        ends = np.cumsum(per_word, dtype=np.int64)
        return ids, total[ends] - total[ends - np.array(per_word, np.int64)]

    def encode_text(self, text: str) -> np.ndarray:
        return self.encode_words([text])[0]


@lru_cache(maxsize=2)
def array_encoder(path: str) -> WordTable:
    """A word table over an :class:`ArrayMerger`, one per process."""
    merger = ArrayMerger(path)
    return WordTable(merger.encode_words, merger.encode_text)


def token_counts(
    docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every whole text: (doc_id, n_bytes, n_tokens, over_limit).

    ``tokenizer`` is a byte-level BPE file that every executor can open. Counts
    equal those of the ``tokenizers`` library without added tokens; the name of a
    special token inside a text counts as that token. A null text counts as
    empty; repeated rows each get a row; other columns are not read.
    """

    def count(batches):
        table = array_encoder(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = pa.array([len(ids) for ids in table.encode(texts)], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(2), sizes], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n")
    )
    counted = read.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
