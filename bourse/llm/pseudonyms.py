"""Format-preserving pseudonyms for personal data, by a keyed Feistel permutation."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Characters change only within their own alphabet; all others stay.
ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
]
_PLACE = {ch: (i, alphabet) for alphabet in ALPHABETS for i, ch in enumerate(alphabet)}
_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_DAYS = dt.date(2100, 1, 1).toordinal() - _FIRST_DAY

KINDS = ["email", "ip", "date", "card", "number"]
_EMAIL = re.compile(r"(?P<email>[\w.%+-]+)@(?=[\w-]+(?:\.[\w-]+)+)")
_NUMBERS = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)"
    r"|(?P<date>\d{4}(?P<a>[-./])\d\d?(?P=a)\d\d?(?!(?P=a)?\d)|\d\d?(?P<b>[-./])\d\d?(?P=b)\d{4}(?!(?P=b)?\d))"
    r"|(?P<card>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|(?:\d{4}\.){3}\d{1,7}|\d{13,19})(?!\d)"
    # A single dot is a decimal point; dots part a number only after a country or area code, or in several places.
    r"|(?P<number>(?:\+\d|\(\d{1,5}\)(?=[ ./-]{0,2}\d))(?:(?:[ ()/-]{0,2}|\.)\d){4,18}"
    r"|(?=(?:\.?\d){7,19}(?!\.?\d))\d+(?:\.\d{2,}){2,}"
    r"|\+?\(?\d(?:[ ()/-]{0,2}\d){6,18})(?!\d)"
    r")(?![^\W_])"
)
_DIGIT = re.compile(r"\d")
_DIGITS = re.compile(r"\d+")
# Fewest and most digits of a phone or similar number.
_FEWEST, _MOST = 7, 19


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _read_date(text: str) -> tuple[tuple, int | None]:
    """The form of a date in digits, and its place in the range of days, or None if it is not a real date there.

    The form is the order of year, month and day, and the width of each, with leading zeros where widths differ.
    """
    parts = _DIGITS.findall(text)
    widths = tuple(map(len, parts))
    zeros = tuple(p[0] == "0" for p in parts) if 1 in widths else ()
    for order in ("ymd",) if widths[0] == 4 else ("dmy", "mdy"):
        values = dict(zip(order, map(int, parts)))
        try:
            day = dt.date(values["y"], values["m"], values["d"]).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        return (order, widths, zeros), day if 0 <= day < _DAYS else None
    return ("", widths, zeros), None


def _write_date(text: str, form: tuple, day: dt.date) -> str:
    """Put another day in the place of a date."""
    order, widths, _ = form
    values = {"y": day.year, "m": day.month, "d": day.day}
    fresh = iter([f"{values[part]:0{width}d}" for part, width in zip(order, widths)])
    return _DIGITS.sub(lambda _: next(fresh), text)


class Pseudonyms:
    """A keyed permutation of the values of each format."""

    def __init__(self, key: str):
        self._key = hashlib.sha256(key.encode()).digest()

    def _round(self, label: str, i: int, value: int) -> int:
        message = f"{label}:{i}:{value}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=self._key, digest_size=32).digest(), "big")

    def permute(self, label: str, value: int, left: int, right: int) -> int:
        """Permute ``value`` within ``left * right`` values.

        The value is split in two halves, and each half is shifted by a keyed
        function of the other, round after round.
        """
        a, b = divmod(value, right)
        for i in range(0, ROUNDS, 2):
            a = (a + self._round(label, i, b)) % left
            b = (b + self._round(label, i + 1, a)) % right
        return a * right + b

    def characters(self, label: str, text: str) -> str:
        """Permute the letters and digits of a text among the texts of the same shape."""
        places = [(at, *_PLACE[ch]) for at, ch in enumerate(text) if ch in _PLACE]
        halves = [1, 1]
        value = 0
        for i, (_, digit, alphabet) in enumerate(places):
            halves[i >= len(places) // 2] *= len(alphabet)
            value = value * len(alphabet) + digit
        value = self.permute(f"{label}:{len(text)}", value, *halves)
        out = list(text)
        for at, _, alphabet in reversed(places):
            value, digit = divmod(value, len(alphabet))
            out[at] = alphabet[digit]
        return "".join(out)

    def _digits(self, text: str, digits: str) -> str:
        """Put other digits in the places of a text's digits."""
        fresh = iter(digits)
        return _DIGIT.sub(lambda _: next(fresh), text)

    def email(self, text: str) -> str:
        return self.characters("email", text)

    def ip(self, text: str) -> str | None:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        value = self.permute("ip", int.from_bytes(bytes(parts), "big"), 2**16, 2**16)
        return ".".join(map(str, value.to_bytes(4, "big")))

    def date(self, text: str) -> str | None:
        """A date of the same form; one that is no date with the day first is read with the month first."""
        form, day = _read_date(text)
        if day is None:
            return None
        while True:  # walk on until the value is a day of the range, and written in the same form, again
            day = self.permute("date", day, 271, 271)
            if day < _DAYS:
                fresh = _write_date(text, form, dt.date.fromordinal(day + _FIRST_DAY))
                if _read_date(fresh) == (form, day):
                    return fresh

    def card(self, text: str) -> str:
        """Valid card numbers map to valid ones, and other long numbers to others."""
        digits = "".join(_DIGIT.findall(text))
        if luhn_digit(digits[:-1]) == digits[-1]:
            body = self.characters("card", digits[:-1])
            return self._digits(text, body + luhn_digit(body))
        while True:
            digits = self.characters("account", digits)
            if luhn_digit(digits[:-1]) != digits[-1]:
                return self._digits(text, digits)

    def number(self, text: str) -> str | None:
        """Phone and similar numbers; a country code stays."""
        if not _FEWEST <= len(_DIGIT.findall(text)) <= _MOST:
            return None
        code = re.match(r"\+\d{1,3}(?=[ (./-])", text)
        head = code[0] if code else ""
        digits = "".join(_DIGIT.findall(text[len(head) :]))
        return head + self._digits(text[len(head) :], self.characters("number", digits))

    def replace(self, text: str) -> tuple[str, list[int]]:
        """The text with pseudonyms, and how many values of each of ``KINDS`` were replaced."""
        counts = [0] * len(KINDS)

        def swap(m: re.Match) -> str:
            kind = m.lastgroup
            read = getattr(self, kind)
            fresh = read(m[kind])
            if fresh is None and kind in ("ip", "date"):  # the form of one, but not a real one
                kind, fresh = "number", self.number(m[kind])
                while fresh is not None and read(fresh) is not None:
                    fresh = self.number(fresh)
            if fresh is None:
                return m[0]
            counts[KINDS.index(kind)] += 1
            return fresh

        if _DIGIT.search(text):
            text = _NUMBERS.sub(swap, text)
        if "@" in text:
            text = _EMAIL.sub(swap, text)
        return text, counts


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data in every text by pseudonyms of the same format.

    Covered are the local parts of e-mail addresses, IPv4 addresses with valid
    parts, real dates from 1900 to 2099 in digits (year, day or month first), card
    numbers (valid ones stay valid) and other numbers of 7 to 19 digits such as phone
    numbers, but no decimal fractions.  Equal values get equal
    pseudonyms in all documents under one ``key``, and different values of one
    format different ones.  Returns the id, ``text`` and a count for each of
    ``KINDS``.  A missing text stays missing and has no counts above zero.
    Repeated rows give equal results, and other columns are ignored.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch in batches:
            fresh, counts = [], []
            for text in batch.column("text").to_pylist():
                new, n = (None, [0] * len(KINDS)) if text is None else names.replace(text)
                fresh.append(new)
                counts.append(n)
            columns = [pa.array(c, pa.int64()) for c in (zip(*counts) if counts else [[]] * len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(fresh, pa.string()), *columns], names=["id", "text", *columns_out]
            )

    columns_out = [f"n_{k}s" for k in KINDS]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in columns_out)
    return texts.mapInArrow(task, f"id {kind}, text string, {counts}").withColumnRenamed("id", id_col)
