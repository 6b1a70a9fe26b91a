"""Pack documents into training sequences of a fixed number of tokens.

The plan is made on the histogram of lengths, which has no more entries than a
sequence has tokens, whatever the corpus holds:

1. List the patterns of one to three lengths that fill a sequence exactly.
2. Find how often to repeat each so that together they use up the histogram: a
   least-squares fit with no negative repeats.
3. Round the repeats down, and fill further sequences with what is left, always
   taking the longest piece that still fits.

Each piece then finds its place from its length and its number among the pieces
of that length, so no task ever sees more than its own share of the corpus.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsluice.llm.stored import stored
from logsluice.llm.words import library_encoder

PIECES = (
    "doc_id long, piece int, start long, length int, ids_crc32 long, ids array<int>, task int, place long"
)


def exact_patterns(size: int) -> np.ndarray:
    """Every set of one to three lengths that adds up to ``size``; 0 stands for none."""
    longest, middle = np.meshgrid(np.arange(1, size + 1), np.arange(size + 1), indexing="ij")
    shortest = size - longest - middle
    fits = (longest >= middle) & (middle >= shortest) & (shortest >= 0)
    return np.stack([longest[fits], middle[fits], shortest[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths come nearest to the histogram.

    Accelerated projected gradient steps on the squared difference. Lengths are
    weighted by their counts, so that rare lengths are fitted as closely as
    frequent ones.
    """
    weight = 1.0 / np.maximum(histogram, 1.0)
    weight[0] = 0.0

    def used(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(patterns[:, k], repeats, len(histogram)) for k in range(3))

    # Scaling each pattern by its scarcest length keeps the steps even.
    scale = np.where(patterns > 0, histogram[patterns], np.inf).min(axis=1)
    repeats, ahead, momentum = np.zeros(len(patterns)), np.zeros(len(patterns)), 1.0
    reach = used(scale)
    step = 1.0 / max(1.0, 3.0 * float((weight * reach).max()))
    for _ in range(rounds):
        slope = (weight * (used(ahead) - histogram))[patterns].sum(axis=1)
        moved = np.maximum(0.0, ahead - step * scale * slope)
        faster = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = np.maximum(0.0, moved + (momentum - 1) / faster * (moved - repeats))
        repeats, momentum = moved, faster
    return repeats


def packing_plan(histogram: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths and how many sequences to build from each.

    ``histogram[n]`` counts the pieces of n tokens. Every piece is used once and
    no pattern is longer than ``size``.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan: list[tuple[int, tuple[int, ...]]] = []

    def take(pattern: tuple[int, ...], most: int) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        repeats = min(most, int((left[lengths] // times).min()))
        if repeats > 0:
            left[lengths] -= repeats * times
            plan.append((repeats, pattern))

    patterns = exact_patterns(size)
    patterns = patterns[((patterns == 0) | (left[patterns] > 0)).all(axis=1)]
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left.astype(float)) + 1e-6).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable"):
            if repeats[at] == 0:
                break
            take(tuple(int(n) for n in patterns[at] if n), int(repeats[at]))
    while left.any():
        pattern, room, rest = [], size, left.copy()
        while room and (fitting := np.flatnonzero(rest[: room + 1])).size:
            pattern.append(int(fitting[-1]))
            rest[pattern[-1]] -= 1
            room -= pattern[-1]
        take(tuple(pattern), int(left.max()))
    return plan


def slots(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first number, first sequence, offset), sorted.

    The pieces of a length, numbered from 0, take the slots of that length in
    turn: one number after another, one sequence after another.
    """
    rows, used, sequence = [], {}, 0
    for repeats, pattern in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + repeats
            offset += length
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int, end_id: int, with_ids: bool, id_col: str, text_col: str
) -> DataFrame:
    """Encode documents and cut those of more than ``size`` tokens into full pieces.

    Only a document's first piece may be shorter. ``task`` and ``place`` number
    the pieces of one length within the task that made them.
    """

    def cut(batches):
        table, task, seen = library_encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), table.encode(batch.column(1).to_pylist())):
                ids = np.append(ids, end_id).astype("<u4")
                begin, end, piece = 0, len(ids) % size or size, 0
                while begin < len(ids):
                    part = ids[begin:end]
                    length = len(part)
                    kept = part.astype(np.int32) if with_ids else None
                    rows.append((doc_id, piece, begin, length, zlib.crc32(part), kept, task, int(seen[length])))
                    seen[length] += 1
                    begin, end, piece = end, end + size, piece + 1
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "place"]
            if columns:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return read.mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    size: int = 1024,
    end_id: int = 2,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document in sequences of at most ``size`` tokens.

    Returns a row for each piece: (doc_id, piece, start, length, ids_crc32,
    sequence_id, offset) and, with ``with_ids``, its token ids. The pieces of one
    ``sequence_id`` by ``offset`` form a sequence without gaps. ``end_id`` follows
    every document, so a null or empty text is a piece of one token. Repeated rows
    are packed as documents of their own; an empty table gives no rows; other
    columns are not read.
    """
    pieces = stored(token_pieces(docs, tokenizer, size, end_id, with_ids, id_col, text_col), "pieces")
    counts = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece_counts")
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length at most
        histogram[row["length"]] = row["n"]
    table = slots(packing_plan(histogram, size))
    keys = table[:, 0] * (1 << 48) + table[:, 1]

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            found = table[np.searchsorted(keys, length.astype(np.int64) * (1 << 48) + number, "right") - 1]
            batch = batch.drop_columns(["number"])
            yield batch.append_column("sequence_id", pa.array(found[:, 2] + number - found[:, 1])).append_column(
                "offset", pa.array(found[:, 3])
            )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    numbered = pieces.join(first, ["task", "length"]).select(
        *(F.col(c).cast("long") if c == "length" else F.col(c) for c in columns), (F.col("first") + F.col("place")).alias("number")
    )
    shape = "doc_id long, piece int, start long, length long, ids_crc32 long, "
    shape += "ids array<int>, " * with_ids + "sequence_id long, offset long"
    return numbered.mapInArrow(place, shape)
