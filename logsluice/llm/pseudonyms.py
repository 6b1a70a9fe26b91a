"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each value found is checked first: card numbers by their check digit, dates by the
calendar, addresses by their ranges. A keyed Feistel permutation then maps it to
another valid value of the same format. The same value becomes the same pseudonym
in every document, so records stay linked, and different values stay different.
Only the holder of the key can tell which value a pseudonym stands for.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX = "0123456789abcdef"
#: Texts that a task holds as Python strings at once.
PORTION = 500


def permute(digits: list[int], radix: int, key: bytes, tweak: str) -> list[int]:
    """A keyed permutation of all digit strings of one length: a Feistel network with modular sums."""
    left, right = digits[: len(digits) // 2], digits[len(digits) // 2 :]
    for turn in range(ROUNDS):
        message = f"{tweak}|{radix}|{len(digits)}|{turn}|{right}".encode()
        value = int.from_bytes(blake2b(message, key=key, digest_size=32).digest(), "big")
        for place, digit in enumerate(left):
            value += digit * radix**place
        left, right = right, [value // radix**place % radix for place in range(len(left))]
    return left + right


def _luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0 and len(set(digits)) > 1


def _iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _address(text: str) -> bool:
    parts = text.split(".")
    return all(int(p) < 256 and str(int(p)) == p for p in parts) and parts[0] != "0"


def _phone(text: str) -> bool:
    return 9 <= sum(c.isdigit() for c in text) <= 15


def _social(text: str) -> bool:
    return text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"


def _always(text: str) -> bool:
    return True


#: A country code; no code is the beginning of another, so each number has one only.
COUNTRY = r"\+(?>1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?"

#: The name of a secret and the sign after it. The look ahead passes over words without such a sign at once.
SECRET = (
    r"(?=[\w.%+-]++[\"']?\s?[=:])[\w.%+-]*?(?i:password|passwd|pwd|secret|token|api[_-]?key)"
    r"(?i:(?:_?access)?[_-]?key)?[\"']?\s?[=:]"
)

#: Kind, pattern and validity. The group "fixed" at the start stays as it is; the first kind that fits wins.
KINDS: list[tuple[str, str, Callable[[str], bool]]] = [
    ("email", r"[A-Za-z0-9._%+-]+(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", _always),
    ("password", rf"(?P<fixed>{SECRET}\s?[\"']?)[A-Za-z0-9+/_.-]{{6,}}", _always),
    ("access_key", r"(?P<fixed>AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])", _always),
    ("hex_key", r"(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])", _always),
    ("iban", r"(?P<fixed>[A-Z]{2})\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _iban),
    ("date", r"\d{4}-\d{2}-\d{2}(?!\d)|\d{1,2}[./]\d{1,2}[./]\d{4}(?!\d)", _always),
    ("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", _address),
    ("social_number", r"\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    # The usual lengths come first, so that a number behind the card is not taken for a part of it.
    ("card", r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)|3[47]\d\d([ -]?)\d{6}\2\d{5}(?!\d)", _luhn),
    ("card", r"\d(?:[ -]?\d){12,18}(?!\d)", _luhn),
    ("phone", rf"(?P<fixed>{COUNTRY}|1[ .-])?(?:\(\d{{2,4}}\)|\d{{2,4}})[ .-]?\d{{3}}[ .-]?\d{{4}}(?!\d)", _phone),
    # Other groupings, after a country code or a leading zero.
    ("phone", rf"(?P<fixed>{COUNTRY}(?:\(0\) ?)?)(?:\(\d{{1,4}}\) ?)?\d(?:[ .-]?\d){{4,12}}(?!\d)", _phone),
    ("phone", r"(?:\(0\d{1,4}\)|0\d{1,4})[ /-]?(?:\d{5,8}|\d{3,4}[ -]\d{3,4}|\d\d(?:[ .-]\d\d){3})(?!\d)", _phone),
]
COMPILED = [(kind, re.compile(pattern), valid) for kind, pattern, valid in KINDS]
#: Where any kind can begin: at a word that holds a digit or one of the signs that the kinds need.
START = re.compile(
    r"(?<![A-Za-z0-9._%+-])(?=[^\s@]*+@|[^\s\d]{0,12}+\d|A[KS]IA[A-Z0-9]{16}|[0-9a-f]{32}|[0-9A-F]{32}"
    rf"|{SECRET})[A-Za-z0-9(+._%-]"
)


def _day(text: str) -> tuple[date, str] | None:
    """The day that a text names and the format it is written in."""
    numbers = [int(x) for x in re.findall(r"\d+", text)]
    if text[4:5] == "-":
        order, shape = (0, 1, 2), "{0:04}-{1:02}-{2:02}"
    else:
        sign = re.search(r"\D", text)[0]
        wide = ":02" if re.match(r"\d\d\D\d\d\D", text) else ""
        # With slashes the month comes first, unless that gives no date.
        first = sign == "/" and numbers[0] <= 12
        order = (2, 0, 1) if first else (2, 1, 0)
        shape = f"{{{1 if first else 2}{wide}}}{sign}{{{2 if first else 1}{wide}}}{sign}{{0:04}}"
    try:
        day = date(*(numbers[k] for k in order))
    except ValueError:
        return None
    return (day, shape) if FIRST_DAY <= day <= LAST_DAY else None


def _date_pseudonym(text: str, key: bytes) -> str | None:
    found = _day(text)
    if not found:
        return None
    number, days = (found[0] - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1
    while True:
        digits = permute([number // 10**k % 10 for k in range(5)], 10, key, "date")
        number = sum(d * 10**k for k, d in enumerate(digits))
        if number < days:
            day = FIRST_DAY + timedelta(number)
            return found[1].format(day.year, day.month, day.day)


def pseudonym(kind: str, value: str, key: bytes, valid: Callable[[str], bool] = _always) -> str:
    """Permute the digits and letters of a value, each within its alphabet, until the result is valid.

    Walking on from an invalid result keeps the mapping one to one.
    """
    alphabets = (HEX.upper() if value.isupper() else HEX,) if kind == "hex_key" else ALPHABETS
    while True:
        letters = list(value)
        for alphabet in alphabets:
            places = [k for k, c in enumerate(letters) if c in alphabet]
            if places:
                moved = permute([alphabet.index(letters[k]) for k in places], len(alphabet), key, kind)
                for k, digit in zip(places, moved):
                    letters[k] = alphabet[digit]
        value = "".join(letters)
        if valid(value):
            return value


def _valid_match(pattern: re.Pattern, text: str, begin: int, valid: Callable[[str], bool]) -> re.Match | None:
    """The longest valid match at a place that ends where the pattern ends or at a space or hyphen within.

    Card and account numbers start with four signs or more in a row. Only such
    matches are shortened, since a series of short numbers would often pass by chance.
    """
    found = pattern.match(text, begin)
    while found and not valid(found.group()):
        cut = max(found.group().rfind(" "), found.group().rfind("-"))
        if cut < 4 or not found.group()[:4].isalnum():
            return None
        found = pattern.match(text, begin, begin + cut)
    return found


def replace_values(text: str, key: bytes) -> tuple[str, int]:
    """A text with its personal values replaced, and how many there were."""
    parts, done, count = [], 0, 0
    at = START.search(text)
    while at:
        begin, after = at.start(), at.start() + 1
        for kind, pattern, valid in COMPILED:
            found = _valid_match(pattern, text, begin, valid)
            if not found:
                continue
            fixed = found.groupdict().get("fixed") or ""
            value = found.group()[len(fixed) :]
            new = (
                _date_pseudonym(value, key)
                if kind == "date"
                else pseudonym(kind, value, key, lambda x, head=fixed, test=valid: test(head + x))
            )
            if new is None:
                continue
            parts += [text[done:begin], fixed, new]
            done = after = found.end()
            count += 1
            break
        at = START.search(text, after)
    return ("".join(parts) + text[done:], count) if count else (text, 0)


def replace_all(texts: pa.Array, key: bytes) -> pa.Array:
    """Structs (text, n_replaced) for an array of texts, worked through in portions to save memory."""
    portions = []
    for begin in range(0, max(len(texts), 1), PORTION):
        rows = [replace_values(t, key) if t else (t, 0) for t in texts.slice(begin, PORTION).to_pylist()]
        columns = [pa.array([row[0] for row in rows], texts.type), pa.array([row[1] for row in rows], pa.int32())]
        portions.append(pa.StructArray.from_arrays(columns, ["text", "n_replaced"]))
    return pa.concat_arrays(portions)


def pseudonymised(text: Column, key: bytes) -> Column:
    """A struct (text, n_replaced) for a text column."""

    @F.arrow_udf("text string, n_replaced int")
    def replaced(texts: pa.Array) -> pa.Array:
        return replace_all(texts, key)

    return replaced(text)


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in place of personal values in the text; all other columns stay.

    Lengths do not change, except that a date without leading zeros may grow or
    shrink. Null and empty texts stay as they are. An email address keeps its
    domain, a phone number its country code.
    """
    return docs.withColumn(text_col, pseudonymised(F.col(text_col), key)["text"])
