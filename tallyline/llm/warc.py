"""Web archives in Zstandard: one frame per record, with a shared dictionary in front.

An archive starts with a skippable frame that holds the dictionary.  Every
record is a frame of its own, so a reader can start at any record.  Pages with
equal content are stored once; the others are revisit records that refer to it.

Archives are written by Spark's text writer, which puts bytes as they are on any
storage Spark can reach.  Its line separator is set to an empty skippable frame,
which every decoder ignores.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.staging import staged

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
#: The dictionary is trained on so many pages at most and has so many bytes.
DICTIONARY_PAGES, DICTIONARY_BYTES = 400, 32_768
#: Payloads shorter than this are stored each time.
LEAST_REVISIT_BYTES = 0
LEVEL = 3
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive whose frames, headers, lengths or digests do not fit together."""


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary for ``samples``; empty when they are too few or too small to train one."""
    if len(samples) < 8 or sum(map(len, samples)) < 8 * size:
        return b""
    return zstandard.train_dictionary(size, samples).as_bytes()


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d*)>", record_id)
    if not found:
        raise ArchiveError(f"not a page record: {record_id}")
    return int(found[1]) if found[1] else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record: the page as an HTTP response, for a revisit its header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {DATE}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes, first: str) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")
    if not lines[0].startswith(first):
        raise ArchiveError(f"expected {first}, found {lines[0][:40]!r}")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def decode_record(record: bytes) -> dict:
    """The page in a record.  Raises ArchiveError if a header, length or digest is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head, "WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - headers.keys()
    if missing:
        raise ArchiveError(f"record without {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"a block of {length} bytes was announced, {len(rest) - 4} came")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest, kind = int(_headers(http, "HTTP/1.")["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
    if kind == "response":
        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ArchiveError("the payload does not match its length or digest")
    elif kind != "revisit" or payload or "warc-refers-to" not in headers:
        raise ArchiveError(f"not a valid {kind} record")
    return {
        "page_id": _page_id(headers["warc-record-id"]), "url": headers.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
        "record_type": kind, "refers_to": _page_id(headers["warc-refers-to"]) if kind == "revisit" else None,
        "payload": payload if kind == "response" else None,
    }


def frames(archive: bytes) -> Iterator[tuple[int, int, bool]]:
    """Start, end and whether it is skippable, for each frame of ``archive``, from the frame and block headers."""
    at, size = 0, len(archive)
    while at < size:
        try:
            magic, start = struct.unpack_from("<I", archive, at)[0], at
            if magic & 0xFFFFFFF0 == 0x184D2A50:
                at += 8 + struct.unpack_from("<I", archive, at + 4)[0]
            elif magic == 0xFD2FB528:
                flags = archive[at + 4]
                single = flags >> 5 & 1
                at += 5 + (1 - single) + (0, 1, 2, 4)[flags & 3] + (single, 2, 4, 8)[flags >> 6]
                last = False
                while not last:
                    block = int.from_bytes(archive[at : at + 3], "little")
                    last = bool(block & 1)
                    at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
                    if at > size:
                        break
                at += 4 * (flags >> 2 & 1)
            else:
                raise ArchiveError(f"no frame at byte {at}")
        except (struct.error, IndexError):
            raise ArchiveError("the archive ends within a frame") from None
        if at > size:
            raise ArchiveError("the archive ends within a frame")
        yield start, at, magic != 0xFD2FB528


def read_archive(archive: bytes) -> Iterator[dict]:
    """The pages of one archive, in order; its leading skippable frame holds the dictionary."""
    decoder = None
    for start, end, skippable in frames(archive):
        if start == 0:
            if not skippable or struct.unpack_from("<I", archive)[0] != DICTIONARY_MAGIC:
                raise ArchiveError("the archive does not start with a dictionary")
            dictionary = archive[8:end]
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        elif not skippable:
            try:
                record = decoder.decompress(archive[start:end])
            except zstandard.ZstdError as error:
                raise ArchiveError(f"damaged frame at byte {start}: {error}") from None
            yield decode_record(record)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into the folder ``path``, one per task.

    Of pages with equal content of at least ``least_revisit_bytes`` bytes,
    the one with the largest ``page_id`` is stored and the others refer to it.
    Null html is empty.  Rows that repeat the largest id are all stored; a null id
    counts as smallest.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    sample = rows.where(F.octet_length("payload") > 0).orderBy(F.xxhash64("page_id"), "digest").limit(DICTIONARY_PAGES)
    dictionary = train_dictionary([bytes(r["payload"]) for r in sample.select("payload").collect()])
    stored = staged(
        rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("stored_as"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "stored-pages",
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        yield pa.record_batch([pa.array([dictionary_frame(dictionary)])], ["frame"])
        for batch in batches:
            made = []
            for page_id, url, payload, digest, stored_as in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "stored_as")), strict=True):
                revisit = stored_as is not None and stored_as != page_id
                made.append(coder.compress(encode_record(page_id, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), stored_as, revisit)))
            yield pa.record_batch([pa.array(made, pa.binary())], ["frame"])

    archived = rows.join(stored, "digest", "left").mapInArrow(encode, "frame binary")
    archived.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def read_archives(spark, path: str, with_payload: bool = False) -> DataFrame:
    """The pages in all archives of the folder ``path``, every record validated.

    Columns: ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (both
    of the full payload), ``record_type``, ``refers_to`` and, on request, the
    ``payload`` of responses.  A damaged archive fails the job.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                pages = []
                for page in read_archive(archive.as_py()):
                    pages.append({c: page[c] for c in columns})
                    if len(pages) == 500:
                        yield pa.RecordBatch.from_pylist(pages, schema)
                        pages = []
                yield pa.RecordBatch.from_pylist(pages, schema)

    kinds = {"page_id": "long", "url": "string", "payload_bytes": "long", "payload_digest": "string", "record_type": "string", "refers_to": "long", "payload": "binary"}
    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = [c for c in kinds if with_payload or c != "payload"]
    schema = pa.schema([(c, arrow[kinds[c]]) for c in columns])
    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(decode, ", ".join(f"{c} {kinds[c]}" for c in columns))
