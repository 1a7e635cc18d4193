"""Personal data in whole texts, also where it is disguised.

Plain identifiers are found in the text as it is. Then transducers rewrite
disguises one after another: look-alike letters and digits of other scripts,
digits spelled as words, and "at" or "dot" written out. Each keeps a map from
its output back to its input, so identifiers found in the rewritten text are
reported where they stand in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """Where an identifier stands, in code points, and whether it is written plainly."""

    start: int
    kind: int
    end: int
    plain: bool


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of every identifier written plainly, without overlaps in a kind."""
    free = 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        before = text[free : match.start()]
        length = len(before) - len(before.rstrip(LOCAL_PART))
        if length:
            yield 0, match.start() - length, match.end()
        free = match.end() if length else match.start() + 1
    for match in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            yield 1, *match.span()
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            yield 2, *match.span()
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            yield 3, *match.span()


#: Cyrillic and Greek letters that look like Latin ones, and what they look like.
LOOK_ALIKES = dict(
    zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXaiknopu", strict=True)
)
FOREIGN = re.compile(r"[^\x00-ɏ‐-‧]")
#: English words for the digits.
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_NUMBER = rf"(?:{_DIGIT}(?![A-Za-z])|[0-9]++)"
#: Digits as words and figures in any mixture.
SPELLED = re.compile(rf"(?:\+|\bplus[ -]+|\b){_NUMBER}(?:(?:[ ]+dot[ ]+|[ ().-]++){_NUMBER})*+", re.IGNORECASE)
SPELLED_PART = re.compile(rf"{_DIGIT}|plus[ -]+|[ ]+dot[ ]+|(?<=[a-z])[ -]+(?=[a-z])", re.IGNORECASE)
#: "(at)" and "[dot]" in any brackets, and bare words only where a whole address is spelled out.
BRACKETED = re.compile(r"(?:(?<!\s)\s+)?[\[({<]\s*(at|dot|@|\.)\s*[\])}>]\s*", re.IGNORECASE)
BARE = re.compile(r"(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]+(?:\s+dot\s+|\.)[A-Za-z0-9-]+)", re.IGNORECASE)
DOMAIN_DOT = re.compile(r"[A-Za-z0-9-]+(?:(\s+dot\s+)|\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*)(?=[A-Za-z0-9])", re.IGNORECASE)
MARKS = {"at": "@", "@": "@", "dot": ".", ".": "."}


class Rewritten:
    """A text with edits applied, which maps spans back to the text before."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        pieces, self.edits, at, length = [], [], 0, 0
        for start, end, new in edits:
            pieces += [text[at:start], new]
            length += start - at
            self.edits.append((length, length + len(new), start, end))
            length, at = length + len(new), end
        self.text = "".join([*pieces, text[at:]])
        self.starts = [e[0] for e in self.edits]

    def source(self, at: int) -> tuple[int, int]:
        """The source characters behind the character at ``at``."""
        i = bisect_right(self.starts, at) - 1
        if i < 0:
            return at, at + 1
        _, new_end, start, end = self.edits[i]
        return (start, end) if at < new_end else (end + at - new_end, end + at - new_end + 1)


def _look_alike(char: str) -> str:
    if unicodedata.category(char) == "Cf":  # invisible
        return ""
    plain = unicodedata.normalize("NFKC", char)
    if len(plain) == 1 and plain.isdecimal():
        return str(unicodedata.decimal(plain))
    return plain if len(plain) == 1 and plain.isascii() else LOOK_ALIKES.get(char, char)


def _look_alikes(text: str) -> list[tuple[int, int, str]]:
    found = ((m.start(), m.end(), _look_alike(m[0])) for m in FOREIGN.finditer(text))
    return [(a, b, new) for a, b, new in found if new != text[a]]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Digits spelled out, in runs that also hold figures or a plus sign, or at least four words."""
    edits = []
    for run in SPELLED.finditer(text):
        if not any(c.isalpha() for c in run[0]):
            continue
        parts = [(*part.span(), part[0].strip(" -").lower()) for part in SPELLED_PART.finditer(text, *run.span())]
        if sum(word in DIGIT_WORDS for *_, word in parts) >= 4 or re.search(r"[0-9+]|plus", run[0], re.IGNORECASE):
            edits += [(start, end, DIGIT_WORDS.get(word) or {"plus": "+", "dot": "."}.get(word, "")) for start, end, word in parts]
    return edits


def _dots_before(text: str, at: int) -> Iterator[tuple[int, int, str]]:
    """Every "dot" between the words that end at ``at``."""
    while True:
        word = at
        while word and text[word - 1] in LOCAL_PART:
            word -= 1
        dot = word
        while dot and text[dot - 1].isspace():
            dot -= 1
        start = dot - 3
        if word in (at, dot) or start < 1 or text[start:dot].lower() != "dot" or not text[start - 1].isspace():
            return
        while start and text[start - 1].isspace():
            start -= 1
        if not start or text[start - 1] not in LOCAL_PART:
            return
        yield start, word, "."
        at = start


def _spelled_marks(text: str) -> list[tuple[int, int, str]]:
    edits = [(*m.span(), MARKS[m[1].lower()]) for m in BRACKETED.finditer(text)]
    edits += [(*m.span(), "@") for m in BARE.finditer(text)]
    signs = [(start, end) for start, end, new in edits if new == "@"] + [m.span() for m in re.finditer("@", text)]
    for start, end in signs:
        edits += _dots_before(text, start)
        while dot := DOMAIN_DOT.match(text, end):
            if dot[1]:
                edits.append((*dot.span(1), "."))
            end = dot.end()
    edits.sort()
    return [e for e, before in zip(edits, [(0, 0, ""), *edits]) if e[0] >= before[1]]


TRANSDUCERS = (_look_alikes, _spelled_digits, _spelled_marks)


def personal_spans(text: str | None) -> list[Span]:
    """All identifiers of a whole text, by start and kind; plain ones always stay.

    A disguised one is left out where a plain one of its kind already covers it,
    or where it only adds number words to a plain card or phone number.
    """
    text = text or ""
    plain = [Span(start, kind, end, True) for kind, start, end in plain_spans(text)]
    steps, current = [], text
    for edits_of in TRANSDUCERS:
        if edits := edits_of(current):
            steps.append(Rewritten(current, edits))
            current = steps[-1].text
    hidden = set()
    for kind, start, end in plain_spans(current) if steps else ():
        last = end - 1
        for step in reversed(steps):
            start, last = step.source(start)[0], step.source(last)[1] - 1
        if not any(s.kind == kind and s.start <= start and (last < s.end or kind >= 2 and s.start == start) for s in plain):
            hidden.add(Span(start, kind, last + 1, False))
    return sorted([*plain, *hidden])


def spans_column(text: Column | str) -> Column:
    """Each text's spans as ``array<struct<start, kind, end, plain>>``."""
    one = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("plain", pa.bool_())])

    @F.arrow_udf("array<struct<start: long, kind: string, end: long, plain: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        found = ([s._replace(kind=KINDS[s.kind])._asdict() for s in personal_spans(t.as_py())] for t in texts)
        return pa.array(found, pa.list_(one))

    return find(text)


def redact(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in brackets; overlapping ones become one."""
    pieces, at = [], 0
    for span in personal_spans(text):
        if span.start >= at:
            pieces += [text[at : span.start], f"[{KINDS[span.kind].upper()}]"]
        at = max(at, span.end)
    return "".join([*pieces, text[at:]]) if pieces else text


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``, and ``n_chars`` brought up to date where present."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array((redact(t.as_py()) for t in texts), pa.string())

    documents = documents.withColumn("text", redacted("text"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        documents = documents.withColumn("n_chars", F.length("text").cast(kind))
    return documents
