"""Near-duplicate vectors by spherical-cap filters.

A filter is a cap: the unit vectors whose dot product with the filter's
direction reaches a height.  Directions are the words of a random product code:
the space is rotated at random and cut into parts, each part has a small code
book, and every combination of one entry per part is a direction.  So a vector
is decoded to all directions it exceeds from a few dozen dot products, without
trying each direction.  Vectors that meet in a filter are verified exactly.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.groups import block_links, components, shared_places
from tallyline.llm.staging import staged

THRESHOLD = 0.98
PARTS, LEAST_ENTRIES = 4, 16
#: The height of a cap lets a random vector exceed so many directions on average.
FILTERS = 32
#: A vector that exceeds fewer directions takes this many of its highest ones.
LEAST_FILTERS = 24
#: Directions per vector of a label, so that unrelated vectors seldom meet at any size.
SPREAD = 128


@functools.cache
def product_code(dim: int, entries: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation of ``dim`` dimensions and one code book of unit entries per part."""
    rng = np.random.default_rng(dim)
    rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
    books = []
    for part in np.array_split(np.arange(dim), min(PARTS, dim)):
        book = rng.standard_normal((entries, len(part)))
        books.append(book / np.linalg.norm(book, axis=1, keepdims=True))
    return rotation, books


def entries_for(vectors: int) -> int:
    """Entries per code book when up to ``vectors`` share a label: directions grow with the data."""
    return max(LEAST_ENTRIES, math.ceil((SPREAD * vectors) ** (1 / PARTS)))


def decode(unit: np.ndarray, entries: int = LEAST_ENTRIES, least: int = LEAST_FILTERS) -> np.ndarray:
    """Numbers of the directions that ``unit`` exceeds, found part by part.

    A prefix of entries is extended only while the best remaining parts could
    still lift it to the height.
    """
    rotation, books = product_code(len(unit), entries)
    height = NormalDist().inv_cdf(1 - min(0.5, FILTERS / entries ** len(books)))
    rotated, scores, start = rotation @ unit, [], 0
    for book in books:
        scores.append(book @ rotated[start : start + book.shape[1]] / math.sqrt(len(books)))
        start += book.shape[1]
    best_rest = np.cumsum([0.0, *[s.max() for s in reversed(scores)]])[::-1]
    cut = height / math.sqrt(len(unit))
    while True:
        numbers, sums = np.zeros(1, np.int64), np.zeros(1)
        for part, own in enumerate(scores):
            sums = (sums[:, None] + own).ravel()
            numbers = (numbers[:, None] * entries + np.arange(entries)).ravel()
            may = sums + best_rest[part + 1] >= cut
            numbers, sums = numbers[may], sums[may]
        if len(sums) >= min(least, entries ** len(books)):
            break
        cut -= 0.25 / math.sqrt(len(unit))
    if cut < height / math.sqrt(len(unit)):
        numbers = numbers[np.argsort(-sums, kind="stable")[:least]]
    return numbers


def _filters(entries: int) -> Callable:
    return lambda batches: _filter_rows(batches, entries)


def _filter_rows(batches: Iterator[pa.RecordBatch], entries: int) -> Iterator[pa.RecordBatch]:
    """Per vector: a digest of label and components, its filters and its components as float64 bytes."""
    for batch in batches:
        digests, buckets, packed = [], [], []
        for label, values in zip(batch["label"].to_pylist(), batch["vector"], strict=True):
            vector = None
            if label is not None and values.is_valid and len(values) and not values.values.null_count:
                vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            length = np.linalg.norm(vector) if vector is not None else 0.0
            if not (math.isfinite(length) and length > 0):
                for column in (digests, buckets, packed):
                    column.append(None)
                continue
            unit = vector / length
            group = f"{len(unit)} {label} ".encode()
            digests.append(hashlib.blake2b(group + vector.tobytes(), digest_size=16).digest())
            buckets.append([xxhash.xxh3_64_intdigest(group + n.tobytes()) - 2**63 for n in decode(unit, entries)])
            packed.append(unit.tobytes())
        yield pa.record_batch(
            [batch["id"], pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
            ["id", "digest", "buckets", "unit"],
        )


def _close(table: pa.Table, i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
    unit = np.stack([np.frombuffer(x, np.float64) for x in table["unit"].to_pylist()])
    return (unit @ unit.T)[i, j] >= threshold


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Groups of vectors with equal labels and a cosine of ``threshold`` or more, in double precision.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly, copies included), ``component_id`` (the smallest id reachable,
    itself included) and ``kept`` (the row's id is its ``component_id``).

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing; nor do rows with a null label or id.  A repeated row is
    one more copy.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    most = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    filtered = staged(rows.mapInArrow(_filters(entries_for(most)), "id long, digest binary, buckets array<long>, unit binary"), "filters")
    classes = staged(
        filtered.where("id is not null and digest is not null").groupBy("digest").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"),
            F.first("buckets").alias("buckets"), F.first("unit").alias("unit"),
        ),
        "classes",
    )
    places = shared_places(classes.select("id", F.lit(1).alias("load"), F.explode("buckets").alias("bucket")))
    links = staged(
        block_links(
            classes.select("id", "weight", "unit").join(places, "id"),
            lambda table, i, j: _close(table, i, j, threshold), ["unit"],
        ),
        "links",
    )
    grouped = (
        classes.select("digest", "id", "weight")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components(links.select("id", "root")), "id", "left")
        .select(
            "digest", F.coalesce("component", "id").alias("component_id"),
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        .where("n_links > 0")
    )
    named = F.col("id").isNotNull()
    return (
        filtered.select("id", "digest").join(staged(grouped, "grouped"), "digest", "left")
        .select(
            F.col("id").alias(id_col),
            F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"),
            F.when(named, F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
