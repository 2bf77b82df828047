"""Personal data in texts, disguised or not, at its place in the source.

Patterns find what is written plainly. Two transducers then undo disguises: the
first turns look-alike characters into plain ones, one for one; the second
rewrites spelled digits, "at" and "dot" in words or brackets, and invisible
characters, and notes where each rewritten stretch came from. The same
patterns run over the result, and what they find is mapped back, so every span
counts code points of the text as it was given.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

KINDS = ["email", "ip", "card", "phone"]
SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("disguised", "boolean"))

# Possessive repeats: no pattern ever goes back over a long run of characters.
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = {ord(c): None for c in " ().+-"}

#: Letters of other scripts that look like these Latin ones.
LOOK_ALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s",
    "ѵ": "v", "ԝ": "w", "х": "x", "у": "y", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J",
    "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X", "ο": "o", "ν": "v", "Α": "A", "Β": "B",
    "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X", "Ζ": "Z",
}
#: Digits in English, German, French and Spanish words.
SPELLED = [
    "zero|null|zéro|cero", "one|eins|un|uno", "two|zwei|deux|dos", "three|drei|trois|tres", "four|vier|quatre|cuatro",
    "five|fünf|cinq|cinco", "six|sechs|seis", "seven|sieben|sept|siete", "eight|acht|huit|ocho", "nine|neun|neuf|nueve",
]
_DIGIT_OF = {word: str(digit) for digit, words in enumerate(SPELLED) for word in words.split("|")} | {"dot": ".", "plus": "+"}
_DIGIT = "(?:" + "|".join("|".join(SPELLED).split("|")) + r")\b"
_LABELS = r"[a-z0-9-]+(?: dot [a-z0-9-]+)*?"
#: A bare "dot" is a word like any other unless one of these ends the name.
_ENDING = r" dot (?:com|net|org|edu|gov|info|io|eu|de|fr|es|uk)\b"
# Every alternative starts with a character that is not a letter: the others are passed quickly.
_DISGUISES = re.compile(
    rf"[\s(:](?P<spelled>(?:plus )?{_DIGIT}(?:(?: dot |[ -]){_DIGIT})+)"
    rf"|(?P<at> at (?={_LABELS}{_ENDING})|[\[(<{{]\s?(?:at|arroba|@)\s?[\])>}}]\s?)"
    rf"|(?P<dot> dot (?={_LABELS}{_ENDING})|(?={_ENDING}) dot |[\[(<{{]\s?(?:dot|punkt|point|punto|\.)\s?[\])>}}]\s?)"
    r"|(?P<hidden>[\u00ad\u200b-\u200f\u2060\ufeff]+)"
)


@lru_cache(maxsize=1)
def plain_characters() -> dict[int, str]:
    """The ASCII character that each look-alike stands for, such as wide letters, other digits and dashes."""
    table = {ord(c): plain for c, plain in LOOK_ALIKES.items()}
    for code in range(128, 0x20000):
        char = chr(code)
        kind = unicodedata.category(char)
        digit = unicodedata.decimal(char, None)
        plain = "-" if kind == "Pd" or char == "−" else " " if kind == "Zs" else unicodedata.normalize("NFKC", char)
        if digit is not None:
            table[code] = str(digit)
        elif len(plain) == 1 and plain.isascii() and kind != "No":
            table[code] = plain
    return table


def _luhn(digits: str) -> bool:
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that a long run of letters is passed only once."""
    before, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > before and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                before = domain.end()
                yield start, before
        at = text.find("@", max(at + 1, before))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, number of the kind, end)`` of identifiers that stand in ``text`` as they are."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].translate(_NO_DIGITS)
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(match[0].translate(_NO_DIGITS)) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def undisguised(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """``text`` in small letters after a space, and its stretches ``(start, source start, source end, rewritten)``."""
    text = " " + text.replace("İ", "i").lower()  # the only letter whose small form is longer
    parts, stretches, at, length = [], [], 0, 0

    def add(part: str, start: int, end: int, rewritten: int) -> None:
        nonlocal length
        if part:
            stretches.append((length, start - 1, end - 1, rewritten))
            parts.append(part)
            length += len(part)

    for match in _DISGUISES.finditer(text):
        kind = match.lastgroup
        start, end = match.span(kind)
        if kind == "spelled":
            plain = "".join(map(_DIGIT_OF.__getitem__, re.split("[ -]", match[kind])))
        else:
            plain = {"at": "@", "dot": ".", "hidden": ""}[kind]
            if plain and start > at and text[start - 1] == " ":
                start -= 1
        add(text[at:start], at, start, 0)
        add(plain, start, end, 1)
        at = end
    add(text[at:], at, len(text), 0)
    return "".join(parts), stretches


def all_spans(text: str) -> list[dict]:
    """Plain spans and those that only show without disguises, by start, then kind.

    A disguised identifier is left out where it overlaps a plain one of its kind.
    """
    plain = plain_spans(text)
    found = [(*span, False) for span in plain]
    latin = text if text.isascii() else text.translate(plain_characters())
    clear, stretches = undisguised(latin)
    if len(stretches) > 1 or latin != text:
        starts = [stretch[0] for stretch in stretches]

        def source(at: int, side: int) -> int:
            """Where character ``at`` begins (side 0) or ends (side 1) in the source."""
            first, start, end, rewritten = stretches[bisect_right(starts, at) - 1]
            return (start, end)[side] if rewritten else start + at - first + side

        for start, kind, end in plain_spans(clear):
            start, end = source(start, 0), source(end - 1, 1)
            if not any(k == kind and s < end and start < e for s, k, e in plain):
                found.append((start, kind, end, True))
    return [{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in sorted(found)]


@F.pandas_udf(SPANS)
def personal_data(texts: pd.Series) -> pd.Series:
    """E-mail, IP, card and phone numbers of each text; none in a null text."""
    return texts.map(lambda text: all_spans(text or ""))


def masked(text: str, spans: str) -> Column:
    """The text with ``[kind]`` in place of each span; of overlapping spans the first counts."""

    def take(done: Column, span: Column) -> Column:
        kept = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        later = F.struct(F.concat(done["text"], kept, F.lit("["), span["kind"], F.lit("]")).alias("text"), span["end"].alias("at"))
        return F.when(span["start"] >= done["at"], later).otherwise(done)

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(
        spans, start, take, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1, F.char_length(text)))
    )


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every whole document: plain ones counted by kind and hashed, all of them listed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_data("text").alias("spans"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    counts = [_count(plain, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
