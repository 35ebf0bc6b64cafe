r"""Find personal data in texts, also where it is written in disguise.

Plain identifiers are found on the text as it stands:

* email: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+``
* ip: four numbers of at most 255 joined by dots
* card: 12 to 19 digits, single spaces or hyphens between them, with a valid Luhn check digit
* phone: ``+`` and 9 to 15 digits among spaces, brackets, dots and hyphens

Disguised ones are found on a normalised copy. Three rewriters run in turn: look-alike
characters become the ASCII ones they imitate, digits spelled as words become digits,
and ``[at]``, ``(dot)`` or ``name at host dot com`` become ``@`` and ``.``. Each rewriter
remembers which stretch of its input every stretch of its output came from, so a span found
on the normalised copy is mapped back to the characters of the source text. A disguised
span is reported only where it overlaps no plain one.

Spans are code point offsets, end exclusive. A null text counts as empty; every row gives one row.
All searches take time in proportion to the text's length.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from loadshape.llm.text_batches import text_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, str, int]  # start, kind, end

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
ANY_DIGIT = re.compile(r"[0-9]")
NOT_LETTERS = re.compile(r"[^A-Za-z]*+")


def _emails(text: str) -> Iterator[Span]:
    floor, at = 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            start = at
            while start > floor and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at:
                floor = domain.end()
                yield start, "email", floor
        at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def find_plain(text: str) -> list[Span]:
    """The identifiers written plainly in ``text``, by start and then kind."""
    found = list(_emails(text))
    if ANY_DIGIT.search(text):
        found += [(m.start(), "ip", m.end()) for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
                found.append((m.start(), "card", m.end()))
        found += [
            (m.start(), "phone", m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15
        ]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


class Homoglyphs(dict):
    """Translation table from look-alike characters to the single ASCII character they imitate.

    Cyrillic and Greek letters and punctuation are listed; full-width forms, styled letters
    and the decimal digits of every script follow from their Unicode properties.
    """

    LISTED = dict(zip("аеорсухіјѕԁһкмтвАВЕКМНОРСТУХІЈЅαοινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhkmtbABEKMHOPCTYXIJSaoivpABEZHIKMNOPTYX"))
    LISTED |= dict.fromkeys("‐‑‒–—−", "-") | dict.fromkeys("。․", ".") | dict.fromkeys("      ", " ")

    def __missing__(self, code: int) -> int:
        char = chr(code)
        if code > 127:
            like = self.LISTED.get(char) or unicodedata.normalize("NFKC", char)
            if (digit := unicodedata.decimal(char, None)) is not None:
                like = str(digit)
            if len(like) == 1 and like.isascii():
                char = like
        self[code] = ord(char)
        return self[code]


HOMOGLYPHS = Homoglyphs()
#: Up to the accented Latin letters few characters are look-alikes (the no-break space is one); above, any may be.
MAY_IMITATE = re.compile(f"[{''.join(chr(c) for c in range(128, 0x250) if HOMOGLYPHS[c] != c)}\u0250-\U0010ffff]")

DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_D = f"(?:{'|'.join(DIGIT_WORDS)})"
_GAP = r"[][ (){}<>.-]++"
#: Figures and spelled digits in a row, with spaces, hyphens, brackets and dots between them and "plus" before them.
NUMBER = re.compile(rf"\b(?:plus[ -]+)?(?:[0-9]++|{_D}\b)(?:{_GAP}(?:dot{_GAP})?(?:[0-9]++|{_D}\b))*+", re.IGNORECASE)
NUMBER_DIGIT = re.compile(rf"[0-9]|{_D}", re.IGNORECASE)
#: No identifier has fewer digits; shorter numbers stay words, as in "ann at one dot com".
LEAST_DIGITS = 4
#: The spelled stretches of a number.
SPELLED = re.compile(rf"(?:\bplus[ -]+)?\b{_D}\b(?:(?: +dot +|[ -]+){_D}\b)*+|\bplus[ -]+(?=[0-9])", re.IGNORECASE)
SPELLED_PART = re.compile(rf"{_D}|dot|plus", re.IGNORECASE)
SPELLED_TO = DIGIT_WORDS | {"dot": ".", "plus": "+"}

AT_DOT = re.compile(
    r" ?[\[({<] ?(at|dot) ?[\])}>] ?"
    r"|(?<=[A-Za-z0-9]) (at) (?=[A-Za-z0-9-]+(?: dot | ?[\[({<] ?dot ?[\])}>] ?)[A-Za-z])"
    r"|(?<=[A-Za-z0-9]) (dot) (?=[A-Za-z0-9])",
    re.IGNORECASE,
)
SPELLED_HINT = re.compile(r"\b(?:at|dot)\b[^@]", re.IGNORECASE)


class Rewritten:
    """A text after some stretches were replaced, with the way back to the source offsets."""

    def __init__(self, source: str, matches: Iterable[re.Match], replacement):
        parts, self.at, self.origin = [], [0], [(0, 0, False)]
        length = done = 0
        for m in matches:
            new = replacement(m)
            parts += [source[done : m.start()], new]
            length += m.start() - done
            self.at += [length, length + len(new)]
            self.origin += [(m.start(), m.end(), True), (m.end(), m.end(), False)]
            length += len(new)
            done = m.end()
        self.text = "".join([*parts, source[done:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that ``text[start:end]`` came from."""
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        (s, _, s_new), (e, e_end, e_new) = self.origin[first], self.origin[last]
        return s if s_new else s + start - self.at[first], e_end if e_new else e + end - self.at[last]


def _spelled_stretches(text: str) -> Iterator[re.Match]:
    """What is spelled in the numbers of ``text`` that are long enough for an identifier."""
    for number in NUMBER.finditer(text):
        if not NOT_LETTERS.fullmatch(number[0]) and len(NUMBER_DIGIT.findall(number[0])) >= LEAST_DIGITS:
            yield from SPELLED.finditer(text, number.start(), number.end())


def _spelled_digits(m: re.Match) -> str:
    return "".join(SPELLED_TO[part.lower()] for part in SPELLED_PART.findall(m[0]))


def _at_or_dot(m: re.Match) -> str:
    return "@" if (m[1] or m[2] or m[3]).lower() == "at" else "."


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """The identifiers that only show on the normalised text, as spans of ``text``; none overlaps a plain one."""
    normal = text.translate(HOMOGLYPHS) if MAY_IMITATE.search(text) else text
    steps = []
    for find, replacement in ((_spelled_stretches, _spelled_digits), (AT_DOT.finditer, _at_or_dot)):
        if find is _spelled_stretches or SPELLED_HINT.search(normal):
            step = Rewritten(normal, find(normal), replacement)
            if len(step.at) > 1:
                steps.append(step)
                normal = step.text
    if normal == text:
        return []
    taken = sorted((start, end) for start, _, end in plain)
    starts, reached = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    found = []
    for start, kind, end in find_plain(normal):
        for step in reversed(steps):
            start, end = step.source_span(start, end)
        before = bisect_left(starts, end)
        if not before or reached[before - 1] <= start:
            found.append((start, kind, end))
    return found


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by start and then kind, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]))))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in square brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


FOUND_SCHEMA = (
    "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint,"
    " base_sha256 string, spans string, n_disguised bigint"
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts and digest of the plain identifiers, then all spans.

    ``n_email`` to ``n_phone`` and ``base_sha256`` (SHA-256 of the joined plain spans) cover plain
    identifiers; ``spans`` also holds the ``n_disguised`` disguised ones.
    """

    def scan(batches):
        for batch in text_slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                plain = find_plain(text or "")
                hidden = find_disguised(text or "", plain)
                counts = [sum(s[1] == kind for s in plain) for kind in KINDS] if plain else [0] * len(KINDS)
                rows.append((*counts, hashlib.sha256(joined(plain).encode()).hexdigest(), joined(plain + hidden), len(hidden)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(column) for column in zip(*rows))],
                names=[field.split()[0] for field in FOUND_SCHEMA.split(",")],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND_SCHEMA)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with all personal data replaced by placeholders; ``n_chars``, if there, follows the new text.

    Null texts stay null. All other columns pass through.
    """
    counted = "n_chars" in docs.columns

    def rewrite(batches):
        for batch in text_slices(batches):
            texts = []
            for text in batch.column("text").to_pylist():
                spans = find_plain(text) if text else []
                texts.append(redacted(text, spans + find_disguised(text, spans)) if text else text)
            new = {"text": pa.array(texts, pa.string())}
            if counted:
                kind = batch.schema.field("n_chars").type
                new["n_chars"] = pa.array([None if t is None else len(t) for t in texts], pa.int64()).cast(kind)
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(names)], names=names)

    return docs.mapInArrow(rewrite, docs.schema)
