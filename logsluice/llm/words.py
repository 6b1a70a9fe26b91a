"""Encode many texts by encoding each distinct word once.

A subword tokenizer breaks every text before a space that stands between two
words, so the ids of a text are those of its words in a row. Corpora repeat
their words, which makes a table of words several times faster than encoding
each text as a whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np


#: A comma or full stop between a letter or digit and a space. Other letters than these may turn into
#: a letter and a mark when normalized, and marks stay with the stop.
PLAIN = "0-9A-Za-zÀ-ÖØ-öø-ÿ"
STOPS = [(re.compile(rf"{re.escape(stop)} (?<=[{PLAIN}]{re.escape(stop)} )"), f" {stop} ") for stop in ",."]
#: How some tokenizers split texts: letters, digits and signs each apart, white space dropped.
LETTERS_APART = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class WordCodes(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, word):
        self[word] = code = len(self)
        self.new.append(word)
        return code


class WordTable:
    """Token ids of words, filled as new words come up and emptied when full.

    ``encode_words`` gives the ids of a list of strings as one array and the
    number of ids of each; ``encode_text`` gives the ids of one whole text. The
    latter takes the texts whose white space is not one space between words.
    ``prefix`` is what the tokenizer puts before every text. ``unify`` may turn a
    text into one with the same ids and fewer distinct words.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        encode_text: Callable[[str], np.ndarray],
        max_words: int = 800_000,
        prefix: str = "",
        unify: Callable[[str], str] = str,
    ):
        self.encode_words, self.encode_text, self.unify = encode_words, encode_text, unify
        self.max_words, self.prefix = max_words, prefix
        self._clear()

    def _clear(self) -> None:
        self.codes = WordCodes()
        self.ids = np.zeros(0, np.int32)
        self.sizes = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.joined = np.zeros(0, bool)

    def _learn(self) -> None:
        """Encode the words that the last lookups added."""
        new, self.codes.new = self.codes.new, []
        if not new:
            return
        # A tuple holds the first word of a text, which has no space before it.
        first = [isinstance(word, tuple) for word in new]
        plain = [word[0] if head else word for word, head in zip(new, first)]
        joined = [
            word[-1:].isspace() or ((not head or self.prefix != "") and (not word or word[0].isspace()))
            for word, head in zip(plain, first)
        ]
        ids, sizes = self.encode_words(
            ["" if skip else (self.prefix if head else " ") + word for word, head, skip in zip(plain, first, joined)]
        )
        begin = len(self.ids)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.starts = np.concatenate([self.starts, begin + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.joined = np.concatenate([self.joined, np.array(joined, bool)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text."""
        out: list[np.ndarray] = []
        for begin in range(0, len(texts), 500):
            if len(self.codes) > self.max_words:
                self._clear()
            out += self._encode(texts[begin : begin + 500])
        return out

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        look = self.codes.__getitem__
        rows = []
        for text in texts:
            words = self.unify(text).split(" ")
            words[0] = (words[0],)
            rows.append(np.fromiter(map(look, words), np.int32, len(words)))
        self._learn()
        codes = np.concatenate(rows)
        begins = np.cumsum([0, *map(len, rows[:-1])])
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[codes] - ends + sizes, sizes) + np.arange(ends[-1])]
        whole = np.logical_or.reduceat(self.joined[codes], begins)
        parts = np.split(ids, np.cumsum(np.add.reduceat(sizes, begins))[:-1])
        return [self.encode_text(text) if skip else part for text, part, skip in zip(texts, parts, whole)]


def unifier(spec: dict) -> Callable[[str], str]:
    """What a tokenizer's own normalizer makes equal, as a cheap step on whole texts.

    ``spec`` is the content of a file of the ``tokenizers`` library. If its
    normalizer turns white space into single spaces, line breaks become spaces; if
    it also lower-cases, so are A-Z. A text is left in its own case where that
    would give a special token, or letters that compose with the marks after them.
    If the tokenizer splits signs from letters anyway, commas and full stops become
    words of their own.
    """
    normalizer = spec.get("normalizer") or {}
    steps = normalizer.get("normalizers", [normalizer])
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    if spaces not in steps or any(step != spaces and step["type"] not in ("NFC", "Lowercase") for step in steps):
        return str
    lowers = {"type": "Lowercase"} in steps
    shape = spec.get("pre_tokenizer") or {}
    apart = shape.get("pretokenizers", [shape])[0] == LETTERS_APART
    special = [token["content"] for token in spec["added_tokens"]]

    def unify(text: str) -> str:
        if any(token in text for token in special):
            return text
        if lowers:
            lower = text.encode().lower().decode()
            if unicodedata.is_normalized("NFC", lower) and not any(token in lower for token in special):
                text = lower
        text = text.replace("\n", " ")
        while "  " in text:
            text = text.replace("  ", " ")
        if apart:
            for stop, alone in STOPS:
                text = stop.sub(alone, text)
        return text

    return unify


@lru_cache(maxsize=2)
def library_encoder(path: str) -> WordTable:
    """A word table over a file of the ``tokenizers`` library, one per process.

    Ids are those of ``encode(text, add_special_tokens=False)``. The file's
    tokenizer has to break texts before a space; one whose tokens span words is
    refused.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes

    def encode_text(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    probe = "of the, in a: one. Two"
    first, *rest = probe.split(" ")
    if encode_words([first, *(" " + word for word in rest)])[0].tolist() != encode_text(probe).tolist():
        raise ValueError(f"{path}: tokens span words")
    return WordTable(encode_words, encode_text, unify=unifier(json.loads(tokenizer.to_str())))
