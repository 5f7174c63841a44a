"""URL filter: which pages a list of rules allows or blocks.

A rule is a host and the beginning of a path, such as ``example.org/es/``.  It fits
its host and all subdomains when the page's path starts with the rule's path.  Of
the rules that fit, the longest wins, and of equally long ones that with the longer host.

The list becomes one block of bytes: the sorted 64-bit xxhash keys of its rules, and
the full rules behind them.  Spark broadcasts it, and every executor keeps it as a file
that its tasks map into memory, so that they share one copy.  A page is looked up by the
rules that could fit it: each suffix of its host with each path length that occurs
in the list.  Their keys are found by one binary search over a whole batch of pages,
and a key counts only if the full rule behind it is the one looked for, so two
rules with one key are told apart.

A list is a setting, not corpus data.  It passes through Spark's driver, and lists of
more than ``MOST_RULES`` rules are refused.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_RULES = 20_000_000
ALLOW, BLOCK = "allow", "block"
# Verdicts for the documented example sites.
DEFAULT_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class DigestArray:
    """Rules sorted by the 64-bit key of their text, in one memory-mapped file.

    The file holds the number of rules, then per rule its key, the end of its text,
    the length of its host and its verdict, then all texts.
    """

    COLUMNS = (("keys", "<u8"), ("ends", "<i8"), ("hosts", "<i4"), ("blocks", "<i4"))

    def __init__(self, path: str, digest: Callable[[bytes], int] = xxhash.xxh64_intdigest):
        self.digest = digest
        size = int(np.fromfile(path, "<i8", 1)[0])
        at = 8
        for name, kind in self.COLUMNS:
            setattr(self, name, np.memmap(path, kind, "r", at, size) if size else np.empty(0, kind))
            at += size * np.dtype(kind).itemsize
        length = int(self.ends[-1]) if size else 0
        self.texts = np.memmap(path, "u1", "r", at, length) if length else np.empty(0, "u1")
        starts = np.concatenate([[0], self.ends[:-1]]) if size else np.empty(0, "i8")
        self.path_lengths = [int(n) for n in np.unique(np.asarray(self.ends) - starts - self.hosts)]

    @staticmethod
    def encode(rules: Iterable[tuple[str, str]], digest: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> bytes:
        """The file's bytes for ``(rule, verdict)`` pairs; of a repeated rule, a blocking one counts."""
        verdicts: dict[bytes, bool] = {}
        for rule, verdict in rules:
            if "/" not in rule or verdict not in (ALLOW, BLOCK):
                raise ValueError(f"not a rule: {rule!r}, {verdict!r}")
            text = rule.encode("utf-8", "surrogatepass")
            verdicts[text] = verdicts.get(text, False) or verdict == BLOCK
            if len(verdicts) > MOST_RULES:
                raise ValueError(f"a rule list may hold {MOST_RULES} rules at most")
        keyed = sorted((digest(text), text) for text in verdicts)
        columns = {
            "keys": [key for key, _ in keyed],
            "ends": np.cumsum([len(text) for _, text in keyed]),
            "hosts": [text.index(b"/") for _, text in keyed],
            "blocks": [verdicts[text] for _, text in keyed],
        }
        parts = [np.asarray(columns[name], kind).tobytes() for name, kind in DigestArray.COLUMNS]
        return b"".join([np.array([len(keyed)], "<i8").tobytes(), *parts, *(text for _, text in keyed)])

    def text(self, place: int) -> bytes:
        start = int(self.ends[place - 1]) if place else 0
        return self.texts[start:int(self.ends[place])].tobytes()

    def places(self, texts: list[bytes]) -> np.ndarray:
        """Where each text lies in the array, or -1."""
        keys = np.array([self.digest(t) for t in texts], "u8")
        place = np.searchsorted(self.keys, keys)
        found = np.full(len(texts), -1)
        hit = np.flatnonzero(place < len(self.keys))
        for i in hit[self.keys[place[hit]] == keys[hit]]:
            at = int(place[i])
            while at < len(self.keys) and self.keys[at] == keys[i]:  # rules that share a key
                if self.text(at) == texts[i]:
                    found[i] = at
                    break
                at += 1
        return found

    def longest(self, sites: list[tuple[bytes, bytes]]) -> list[int]:
        """Per ``(host, path)``, the place of the longest rule that fits, or -1."""
        wanted: dict[bytes, int] = {}
        candidates = []
        for host, path in sites:
            lengths = [n for n in self.path_lengths if n <= len(path)]
            suffixes = [host]
            while b"." in suffixes[-1]:
                suffixes.append(suffixes[-1].partition(b".")[2])
            own = [suffix + path[:n] for suffix in suffixes for n in lengths] if host else []
            own.sort(key=len, reverse=True)  # stable: of equal lengths, the longer host stays first
            candidates.append([wanted.setdefault(text, len(wanted)) for text in own])
        place = self.places(list(wanted))
        return [next((int(place[c]) for c in own if place[c] >= 0), -1) for own in candidates]


def kept_as_file(content: Broadcast, name: str) -> str:
    """The path of ``content`` as a file in this executor's own Spark folder, written by the first task to ask."""
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    if not os.path.exists(path):
        own = f"{path}.{uuid.uuid4().hex}"
        with open(own, "wb") as out:
            out.write(content.value)
        os.replace(own, path)  # tasks that write at the same time write the same bytes
    return path


def url_verdicts(pages: DataFrame, rules: Iterable[tuple[str, str]] = DEFAULT_RULES, unlisted: str = ALLOW) -> DataFrame:
    """Per page: ``page_id, host, path, rule, verdict``.

    ``rules`` are ``(host/path, verdict)`` pairs, verdicts ``allow`` or ``block``.
    Pages that no rule fits get ``unlisted`` and a null rule; so do pages whose url
    is null or has no ``://``, whose host and path are empty.  Every row is judged
    by its own url, so repeated rows, null ids and further columns change nothing.
    """
    content, name = pages.sparkSession.sparkContext.broadcast(DigestArray.encode(rules)), f"url-rules-{uuid.uuid4().hex}"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = DigestArray(kept_as_file(content, name))
        for batch in batches:
            sites = [(h.encode("utf-8", "surrogatepass"), p.encode("utf-8", "surrogatepass"))
                     for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            places = array.longest(sites)
            rule = [array.text(p).decode("utf-8", "surrogatepass") if p >= 0 else None for p in places]
            verdict = [unlisted if p < 0 else BLOCK if array.blocks[p] else ALLOW for p in places]
            columns = [batch["page_id"], batch["host"], batch["path"], pa.array(rule, pa.string()), pa.array(verdict, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    sites = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return sites.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
