"""Personal data in texts, also where it is disguised.

Detectors find e-mail and network addresses, card and phone numbers.  Disguised
ones are found on a normalised text: look-alike letters of other scripts become
Latin ones, spelled digits become digits, and "at" and "dot" become signs.  Each
replacement keeps its place in the source, so that what is found in the
normalised text is mapped back to the characters it came from.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9][0-9 .()-]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones, and full-width forms.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅαορνιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijshdqwABEKMHOPCTYXIJSaopviABEZHIKMNOPTYX", strict=True))
LOOKALIKES |= {chr(0xFF01 + k): chr(0x21 + k) for k in range(94)}
#: Invisible characters that split words.
INVISIBLE = "​‌‍⁠﻿­"
SPELLED = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

_ODD_LETTERS = re.compile(f"[{re.escape(''.join(LOOKALIKES))}{INVISIBLE}]")
_DIGIT_WORD = "|".join(SPELLED)
_DIGIT_RUN = re.compile(rf"\b(?:{_DIGIT_WORD}|[0-9]+)(?:[ .-]{{1,2}}(?:{_DIGIT_WORD}|[0-9]+))+\b", re.IGNORECASE)
_ONE_DIGIT = re.compile(_DIGIT_WORD, re.IGNORECASE)
_BRACKETED = re.compile(r" {0,2}[\[({] {0,2}(at|dot|@|\.) {0,2}[\])}] {0,2}", re.IGNORECASE)
_SIGNS = {"at": "@", "dot": ".", "@": "@", ".": "."}
#: The part of a bracketed word or sign that is quick to search for.
_BRACKETED_SIGN = re.compile(r"[\[({] {0,2}(?:at|dot|@|\.) {0,2}[\])}]", re.IGNORECASE)


def _sign(word: str, sign: str) -> str:
    """Pattern of ``sign`` as a word, as a bracketed word or as itself."""
    return rf"(?: {{1,2}}{word} {{1,2}}| {{0,2}}[\[({{] {{0,2}}{word} {{0,2}}[\])}}] {{0,2}}|{re.escape(sign)})"


_SPOKEN_DOT = re.compile(_sign("dot", "."), re.IGNORECASE)
_SPOKEN = re.compile(
    rf"(?<![^\s,;:()\[\]{{}}<>\"'])[A-Za-z0-9._%+-]{{1,64}}+({_sign('at', '@')})[A-Za-z0-9-]{{1,63}}+((?:{_SPOKEN_DOT.pattern}[A-Za-z0-9-]{{1,63}}+){{1,4}})", re.IGNORECASE
)


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every identifier written plainly, ordered by kind and start.

    Per kind the matches are the leftmost ones that do not overlap; those that
    fail a check (parts of an address above 255, digit counts, the card
    checksum) are dropped.  Takes time in proportion to the text, whatever it
    holds.
    """
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((0, start, done))
        done = max(done, at + 1)
        at = text.find("@", done)
    for run in _NUMERIC.finditer(text):
        first, last = run.span()
        for m in _IP.finditer(text, first, last):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text, first, last):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((2, *m.span()))
        if first and text[first - 1] == "+" and (m := _PHONE.match(text, first, last)) and 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, first - 1, m.end()))
    return sorted(found)


class Transducer:
    """A text rewritten step by step that knows where each of its characters came from."""

    def __init__(self, text: str):
        self.text = text
        self._steps: list[tuple[list[int], list[tuple[int, int, int]]]] = []

    def replace(self, changes: list[tuple[int, int, str]]) -> None:
        """Replace the given ``(start, end, new)`` spans, which are in order and apart."""
        starts, moves, parts, at, size = [], [], [], 0, 0
        for start, end, new in changes:
            parts += [self.text[at:start], new]
            size += start - at
            starts.append(size)
            size += len(new)
            moves.append((size, start, end))
            at = end
        if changes:
            self.text = "".join(parts) + self.text[at:]
            self._steps.append((starts, moves))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span of ``start`` to ``end``: a replaced part counts as a whole."""
        last = end - 1
        for starts, moves in reversed(self._steps):
            start, last = self._back(starts, moves, start, False), self._back(starts, moves, last, True)
        return start, last + 1

    @staticmethod
    def _back(starts: list[int], moves: list[tuple[int, int, int]], at: int, is_last: bool) -> int:
        # An empty replacement starts where the next one or plain text does, so the last of them counts.
        k = bisect_right(starts, at) - 1
        if k < 0:
            return at
        new_end, old_start, old_end = moves[k]
        if at < new_end:
            return old_end - 1 if is_last else old_start
        return old_end + at - new_end


def undisguised(text: str) -> Transducer | None:
    """``text`` with disguises undone; none if it holds no sign of one."""
    lower = text.lower()
    odd = not text.isascii() and _ODD_LETTERS.search(text)
    dots, spelled = "dot" in lower or _BRACKETED_SIGN.search(text) is not None, sum(w in lower for w in SPELLED) > 0
    if not (odd or dots or spelled):
        return None
    plain = Transducer(text)
    if odd:
        plain.replace([(*m.span(), LOOKALIKES.get(m[0], "")) for m in _ODD_LETTERS.finditer(text)])
    if spelled or odd:
        changes = []
        for run in _DIGIT_RUN.finditer(plain.text):
            words = list(_ONE_DIGIT.finditer(run[0]))
            for k, word in enumerate(words):
                start, end = word.span()
                # A single space or dash between two spelled digits goes with the first.
                joined = k + 1 < len(words) and run[0][end : words[k + 1].start()] in (" ", "-")
                changes.append((run.start() + start, run.start() + end + joined, SPELLED[word[0].lower()]))
        plain.replace(changes)
    if dots or odd:
        changes = []
        for m in _SPOKEN.finditer(plain.text):
            disguised = [d for d in _SPOKEN_DOT.finditer(m[2]) if d[0] != "."]
            if m[1].strip().lower() == "at" and not disguised:
                continue  # "sold at example.com" names a place
            changes += [(*m.span(1), "@")] if m[1] != "@" else []
            changes += [(m.start(2) + d.start(), m.start(2) + d.end(), ".") for d in disguised]
        plain.replace(changes)
        plain.replace([(*m.span(), _SIGNS[m[1].lower()]) for m in _BRACKETED.finditer(plain.text)])
    return plain


def find_personal_data(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans written plainly, and all spans: those plus disguised ones.

    A disguised span that meets plain ones of its kind counts only if it holds them
    whole and reaches further, as where a look-alike letter cuts an address short.
    """
    base = find_identifiers(text)
    plain = undisguised(text)
    if plain is None or plain.text == text:
        return base, base
    every = set(base)
    taken = {k: [(s, e) for kind, s, e in base if kind == k] for k in range(len(KINDS))}
    for kind, start, end in find_identifiers(plain.text):
        start, end = plain.source(start, end)
        first = bisect_right(taken[kind], start, key=lambda span: span[1])
        met = taken[kind][first:bisect_left(taken[kind], end, key=lambda span: span[0])]
        if not met or (start <= met[0][0] and met[-1][1] <= end):
            every.add((kind, start, end))
    return base, sorted(every)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id``, ``text``), as positions in code points.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    identifiers written plainly; ``base_sha256``, the hash of their spans;
    ``spans``, these and the disguised ones as ``kind:start:end``, ordered by
    kind and start.  Null texts are empty.  Repeated rows and null ids get a row
    each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes, spans = [[] for _ in KINDS], [], []
            for text in batch["text"]:
                base, every = find_personal_data(text.as_py() or "")
                for kind, column in enumerate(counts):
                    column.append(sum(k == kind for k, _, _ in base))
                hashes.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                spans.append(_joined(every))
            yield pa.record_batch(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in counts), pa.array(hashes, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(scan, f"doc_id {kind}, {counts}, base_sha256 string, spans string")
