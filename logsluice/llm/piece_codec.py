"""SentencePiece encoding and decoding as a streaming Viterbi search.

The search walks over a text once and keeps, for each position, the last piece of
the best encoding up to there. A new piece can only start within the longest
piece's length of the end, so only that many paths are still alive. As soon as
all of them pass through one boundary, the pieces before it are final: they are
emitted and forgotten. Memory depends on the longest piece, not on the text.

In a model of byte-pair type, an encoding is right exactly if every two pieces in
a row would also come out if merged by themselves. That makes one path per
position survive, and the result equals that of merging the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsluice.llm.words import WordTable

#: Stands for a space inside pieces.
SPACE = "▁"


class PieceCodec:
    """Encoder and decoder over a SentencePiece model file of byte-pair type with byte fallback."""

    def __init__(self, path: str, max_pairs: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: model.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        bytes_of = {i: bytes([int(names[i][1:-1], 16)]) for i in range(size) if model.is_byte(i)}
        self.byte_ids = {data[0]: i for i, data in bytes_of.items()}
        self.raw = [bytes_of.get(i, b"") for i in range(size)]
        for i in plain:
            self.raw[i] = names[i].replace(SPACE, " ").encode()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.max_pairs = max_pairs
        probe = "One two,  three\nfour"
        if len(self.byte_ids) != 256 or self.encode(probe).tolist() != model.encode(probe):
            raise ValueError(f"{path}: not a byte-pair model with byte fallback and plain text")

    def _merged(self, text: str) -> list[str]:
        """Merge a few characters the plain way: best score first, then leftmost."""
        parts = list(text)
        while True:
            best = max(
                ((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                default=None,
            )
            if best is None:
                return parts
            at = -best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, key: tuple[str, str]) -> bool:
        """Whether two pieces in a row come out of merging their joint text."""
        if len(self.pairs) >= self.max_pairs:
            self.pairs.clear()
        self.pairs[key] = found = self._merged(key[0] + key[1]) == [*key]
        return found

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text whose spaces are marked already, as soon as they are final."""
        last = [""]  # the last piece of the encoding that ends at each position from `done` on
        done, longest, ids, known, check = 0, self.longest, self.ids, self.pairs.get, self._stay_apart
        for end in range(1, len(text) + 1):
            # Of all pieces that end here, one goes with the encoding before it.
            for start in range(end - 1, max(done, end - longest) - 1, -1):
                piece = text[start:end]
                if piece in ids or start == end - 1:
                    key = (last[start - done], piece)
                    fits = known(key)
                    if start == 0 or fits or (fits is None and check(key)):
                        last.append(piece)
                        break
            else:
                raise AssertionError("no path")
            if end - done >= 4 * self.longest:
                meeting = self._meeting(last, end - done)
                if meeting:
                    yield from self._path(last, meeting)
                    last = last[meeting:]
                    done += meeting
        yield from self._path(last, len(last) - 1)

    def _meeting(self, last: list[str], end: int) -> int:
        """The latest boundary that the paths from the last positions all pass, or 0."""
        alive = set(range(end - self.longest + 1, end + 1))
        while len(alive) > 1:
            top = max(alive)
            alive.remove(top)
            alive.add(top - len(last[top]))
        return alive.pop()

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        found = []
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _to_ids(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.pieces(text.replace(" ", SPACE)):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids[b] for b in piece.encode()]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; a space is put before it, as the model was trained."""
        return np.array(self._to_ids(" " + text) if text else [], np.int32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._to_ids(word) for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum())), sizes

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_codec(path: str) -> tuple[PieceCodec, WordTable]:
    """A codec and a word table over it, one per process."""
    codec = PieceCodec(path)
    return codec, WordTable(codec.encode_words, codec.encode, prefix=" ")


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every whole text, as the ``sentencepiece`` library gives them.

    ``model`` is a file that every executor can open. A null or empty text has no
    ids; repeated rows each get a row; other columns are not read.
    """

    def encode(batches):
        table = piece_codec(model)[1]
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                ids = pa.array(table.encode(part.column(1).to_pylist()), pa.list_(pa.int32()))
                yield pa.record_batch([part.column(0), ids], ["doc_id", "ids"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids); null ids give an empty text."""

    def decode(batches):
        codec = piece_codec(model)[0]
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                texts = [codec.decode(ids or []) for ids in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoded_and_decoded(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids, same_text): the ids of each text and whether decoding them gives it back."""

    def both(batches):
        codec, table = piece_codec(model)
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                texts = part.column(1).to_pylist()
                ids = table.encode(texts)
                same = [codec.decode(found.tolist()) == text for found, text in zip(ids, texts)]
                columns = [part.column(0), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(same)]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids", "same_text"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        both, "doc_id long, n_tokens long, ids array<int>, same_text boolean"
    )
