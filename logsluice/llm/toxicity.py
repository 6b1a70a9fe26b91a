"""Toxicity by embeddings of the character n-grams in a document's words.

A word is the mean of the vectors of its character n-grams, a document the mean
of its words, and a linear softmax on top tells toxic from other documents. The
vectors and the softmax are trained together. A misspelt or inflected insult
shares most n-grams with the word it comes from, so it scores alike without ever
having been seen.

Once trained, the model comes down to one number per n-gram. These numbers are
all that the executors need.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsluice.llm.stored import stored
from logsluice.llm.words import WordCodes

#: Lengths in bytes of the n-grams, with < and > around each word.
LENGTHS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
#: Labelled documents of each class that training takes at most.
SAMPLE = 2500
#: An n-gram needs to occur in this many training documents to get a vector.
LEAST_DOCUMENTS = 8
#: N-grams in a larger share of them, like those of function words, get none either.
MOST_SHARE = 0.2
#: Neutral words added to each document, so that a few words alone prove little.
NEUTRAL = 15
#: Bytes of text that are scored at once, and words whose scores a task remembers.
PORTION, REMEMBERED = 1 << 20, 200_000
BAGS = pa.schema([("toxic", pa.int32()), ("words", pa.int32()), ("grams", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all n-grams, word after word, and how many each word has."""
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))  # bytes to the end of the word
    code = np.zeros(len(data), np.uint64)
    grams, owners = [], []
    for n in range(1, LENGTHS[-1] + 1):
        code = code[: len(data) - n + 1] * np.uint64(0x100000001B3) + data[n - 1 :] + np.uint64(1)
        if n in LENGTHS:
            inside = left[: len(code)] >= n
            mixed = (code[inside] ^ (code[inside] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
            grams.append((mixed >> np.uint64(40)).astype(np.int64) % BUCKETS)
            owners.append(owner[: len(code)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(grams)[order], np.bincount(owners, minlength=len(words))


@dataclass
class ToxicityModel:
    """A weight for each n-gram bucket and a bias; a positive sum speaks for toxic."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        grams, sizes = word_grams(words)
        return np.add.reduceat(self.weights[grams], np.cumsum(sizes) - sizes) / sizes

    def score(self, total: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Chance of toxic from the sum of the word scores and the number of words."""
        return 1 / (1 + np.exp(-np.clip(total / (words + NEUTRAL) + self.bias, -500, 500)))


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def portions(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """``texts`` in runs of a megabyte at most, or of a single longer text."""
    run: list[bytes] = []
    size = 0
    for text in texts:
        if run and size + len(text) > PORTION:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def gram_shares(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """The n-gram buckets of a text, what each adds to the sum of the word means, and the number of words."""
    counts = Counter(words_of(text))
    words, shares = list(counts), np.zeros(BUCKETS)
    for begin in range(0, len(words), 20_000):
        part = words[begin : begin + 20_000]
        grams, sizes = word_grams(part)
        each = np.fromiter(map(counts.__getitem__, part), float, len(part)) / sizes
        shares += np.bincount(grams, np.repeat(each, sizes), BUCKETS)
    found = np.flatnonzero(shares)
    return found.astype(np.int32), shares[found].astype(np.float32), counts.total()


def train(
    grams: list[np.ndarray], shares: list[np.ndarray], words: np.ndarray, toxic: np.ndarray,
    epochs: int = 8, batch: int = 64, rate: float = 0.02,
) -> ToxicityModel:
    """Train n-gram vectors and softmax jointly with Adam steps.

    The first three arguments hold what :func:`gram_shares` gives for each document,
    limited to the n-grams that get a vector. Documents without words are left out.
    """
    random = np.random.default_rng(7)
    used = np.flatnonzero(words)
    if not len(used):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    # A document's mean is small where few words matter; the factor lets steps act on it.
    gain = 20.0
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, bias)]
    trained = np.zeros(BUCKETS, bool)
    step = 0
    for _ in range(epochs):
        random.shuffle(used)
        for begin in range(0, len(used), batch):
            chosen, step = used[begin : begin + batch], step + 1
            own = np.concatenate([grams[k] for k in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(grams[k]) for k in chosen])
            share = gain * np.concatenate([shares[k] for k in chosen]) / (words[chosen] + NEUTRAL)[owner]
            doc = np.stack([np.bincount(owner, share * vectors[own, k], len(chosen)) for k in range(DIMENSIONS)], axis=1)
            logits = doc @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(chosen)), toxic[chosen]] -= 1
            slope = chance / len(chosen)
            of_doc = slope @ softmax.T
            touched = np.flatnonzero(np.bincount(own, minlength=BUCKETS))
            trained[touched] = True
            found = np.stack(
                [np.bincount(own, share * of_doc[owner, k], BUCKETS)[touched] for k in range(DIMENSIONS)], axis=1
            )
            rows = (touched, slice(None), slice(None))
            for x, at, slope_x, (mean, square) in zip(
                (vectors, softmax, bias), rows, (found, doc.T @ slope, slope.sum(axis=0)), state
            ):
                mean[at] = 0.9 * mean[at] + 0.1 * slope_x
                square[at] = 0.99 * square[at] + 0.01 * slope_x**2
                scale = rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                x[at] -= scale * mean[at] / (np.sqrt(square[at]) + 1e-8)
    vectors[~trained] = 0
    weights = gain * vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights.astype(np.float32), float(bias[1] - bias[0]))


def is_held_out(doc_id: str = "doc_id"):
    """A third of all documents, by their id, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Train on the labelled documents that are not held out.

    ``docs`` is (doc_id, text), ``labels`` (doc_id, toxic). At most ``sample``
    documents of each class are taken, by a hash of their ids; the bias then makes
    up for the share of toxic documents among all labels. Rows without a label are
    ignored; without any label every document scores alike. Executors turn the texts
    into n-gram numbers, so that no text comes to the driver.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(
        F.col("toxic").isin(0, 1) & ~is_held_out()
    )
    counts = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    chosen = [usable.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    picked = docs.select("doc_id", text).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def bags(batches):
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                grams, shares, words = gram_shares(text.as_py())
                yield pa.RecordBatch.from_pydict({"toxic": [label], "words": [words], "grams": [grams], "shares": [shares]}, BAGS)

    table = stored(picked.mapInArrow(bags, "toxic int, words int, grams array<int>, shares array<float>"), "training_grams")
    total = table.filter("words > 0").count()
    spread = table.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    useful = np.zeros(BUCKETS, bool)
    useful[[row["gram"] for row in spread.filter(
        F.col("count").between(LEAST_DOCUMENTS, max(LEAST_DOCUMENTS, MOST_SHARE * total))
    ).collect()]] = True  # as many rows as there are buckets at most

    def limited(batches):
        for batch in batches:
            for row in batch.to_pylist():
                grams = np.array(row["grams"], np.int32)
                known = useful[grams]
                row |= {"grams": grams[known], "shares": np.array(row["shares"], np.float32)[known]}
                yield pa.RecordBatch.from_pydict({name: [value] for name, value in row.items()}, BAGS)

    sample_rows = table.mapInArrow(limited, table.schema).toArrow()  # two samples at most
    toxic, words = (sample_rows.column(name).to_numpy().astype(np.int64) for name in ("toxic", "words"))
    grams, shares = ([x.values.to_numpy() for x in sample_rows.column(name)] for name in ("grams", "shares"))
    model = train(grams, shares, words, toxic)
    if 0 < toxic.sum() < len(toxic):
        model.bias += float(np.log(counts[1] / counts[0]) - np.log(toxic.sum() / (len(toxic) - toxic.sum())))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, from 0 to 1. Null and empty texts get that of a text without words."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes, known = WordCodes(), np.zeros(0)
        for batch in batches:
            totals, sizes = [], []
            for part in portions(text.as_py() for text in batch):
                if len(codes) > REMEMBERED:
                    codes, known = WordCodes(), np.zeros(0)
                rows = []
                for text in part:
                    words = words_of(text)
                    rows.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
                if codes.new:
                    known, codes.new = np.concatenate([known, model.word_scores(codes.new)]), []
                totals += [known[row].sum() for row in rows]
                sizes += [len(row) for row in rows]
            yield pa.array(model.score(np.array(totals), np.array(sizes)), pa.float64())

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every text in ``docs`` (doc_id, text), whatever its length.

    Repeated rows each get a score; other columns are not read.
    """
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; ids may repeat or be null."""
    return docs.filter(toxicity(F.col("text"), fit_toxicity(docs, labels)) < threshold)
