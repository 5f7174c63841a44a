"""The keyed store and its field-level upsert.

A store record is identified by ``(state, date)`` as exact text.  An upsert
sets only the fields a message carries: an explicit null overwrites, an absent
field keeps its value, a new key is inserted.  Among all writes to one field of
one key, the write with the highest ``seq`` wins.

Rows of the store carry, per measure, the ``seq`` of the write that set it
(``deaths_seq``, ``confirmed_seq``; null when never set).  A value present in a
store loaded from elsewhere, which predates every message, gets ``BASE_SEQ``.
Merging keeps, per key and measure, the value with the highest ``seq``: writes
fold with ``max_by(value, seq)`` and meet the stored row in a field-by-field
comparison of ``seq``.  That merge is commutative, associative and idempotent,
so any split of the messages into batches, any batch order and any replay of a
batch give the same store.

``_present`` is the sorted list of the four field names ever set on a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("state", "date")
MEASURES = ("deaths", "confirmed")
FIELD_NAMES = ("confirmed", "date", "deaths", "state")
BASE_SEQ = -(2**63)

PUBLIC_COLUMNS = ("state", "date", "deaths", "confirmed", "_present")
STORE_COLUMNS = (*PUBLIC_COLUMNS, "deaths_seq", "confirmed_seq")


def _has(field: str) -> Column:
    return F.coalesce(F.array_contains("_present", field), F.lit(False))


def stored_rows(store: DataFrame) -> DataFrame:
    """Canonical store rows (``STORE_COLUMNS``) from a store table.

    A table without ``*_seq`` columns is a store loaded from elsewhere: its set
    fields get ``BASE_SEQ``, and a value whose name is missing from
    ``_present`` counts as never set.
    """
    cols = set(store.columns)
    out = [F.col("state"), F.col("date")]
    seqs = []
    for m in MEASURES:
        seq_col = f"{m}_seq"
        if seq_col in cols:
            seq = F.col(seq_col).cast("long")
        else:
            seq = F.when(_has(m), F.lit(BASE_SEQ))
        out.append(F.when(seq.isNotNull(), F.col(m)).cast("int").alias(m))
        seqs.append(seq.alias(seq_col))
    return store.select(*out, F.col("_present"), *seqs)


def _has_sql(field: str, names: str = "_present") -> str:
    return f"coalesce(array_contains({names}, '{field}'), false)"


def message_patches(valid: DataFrame) -> DataFrame:
    """Canonical store rows from valid decoded messages (``seq``, fields, ``_present``)."""
    return valid.selectExpr(
        *KEY, *[f"int(CASE WHEN {_has_sql(m)} THEN {m} END) AS {m}" for m in MEASURES], "_present",
        *[f"bigint(CASE WHEN {_has_sql(m)} THEN seq END) AS {m}_seq" for m in MEASURES])


# The public names of the fields ever set, in sorted order.
_PRESENT_NAMES = """array_compact(array(
    CASE WHEN confirmed_seq IS NOT NULL THEN 'confirmed' END, CASE WHEN _has_date THEN 'date' END,
    CASE WHEN deaths_seq IS NOT NULL THEN 'deaths' END, CASE WHEN _has_state THEN 'state' END)) AS _present"""


def _canonical(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(*KEY, *MEASURES, _PRESENT_NAMES, *[f"{m}_seq" for m in MEASURES])


def canonical_rows(rows: DataFrame) -> DataFrame:
    """Canonical rows already unique per key, normalised row by row like ``fold_store_rows``."""
    return _canonical(rows.selectExpr("*", f"{_has_sql('state')} AS _has_state", f"{_has_sql('date')} AS _has_date"))


def fold_store_rows(rows: DataFrame) -> DataFrame:
    """Merge canonical rows into one row per key: the latest write per field wins."""
    return _canonical(rows.groupBy(*KEY).agg(*map(F.expr, [
        *[f"max_by({m}, {m}_seq) AS {m}" for m in MEASURES],
        *[f"max({m}_seq) AS {m}_seq" for m in MEASURES],
        *[f"bool_or({_has_sql(k)}) AS _has_{k}" for k in KEY],
    ])))


def apply_patches(base: DataFrame, patches: DataFrame) -> DataFrame:
    """Canonical ``base`` rows (unique per key) with canonical ``patches`` folded in.

    The writes are folded to one row per key and joined to the base in one full
    outer join, so each side is read and shuffled once.  Each base row merges
    with its key's writes field by field (the higher ``seq`` wins), and keys
    the base lacks are inserted.
    """
    writes = fold_store_rows(patches).selectExpr(
        *KEY, *[f"{c} AS _w{c}" for c in (*MEASURES, "deaths_seq", "confirmed_seq", "_present")])
    merged = []
    for m in MEASURES:
        newer = f"_w{m}_seq IS NOT NULL AND ({m}_seq IS NULL OR _w{m}_seq >= {m}_seq)"
        merged += [f"CASE WHEN {newer} THEN _w{c} ELSE {c} END AS {c}" for c in (m, f"{m}_seq")]
    has = [f"{_has_sql(k)} OR {_has_sql(k, '_w_present')} AS _has_{k}" for k in KEY]
    return _canonical(base.join(writes, on=list(KEY), how="full").selectExpr(*KEY, *merged, *has))


def public_view(rows: DataFrame) -> DataFrame:
    """The store as users see it: key, measures and ``_present``."""
    return rows.select(*PUBLIC_COLUMNS)


def upsert_merge(target: DataFrame, patches: DataFrame) -> DataFrame:
    """Canonical rows of the store table ``target`` with canonical ``patches`` applied."""
    return apply_patches(stored_rows(target), patches)


def touched_keys(valid: DataFrame) -> DataFrame:
    """The keys of valid messages, with the number of ``messages`` for each."""
    return valid.groupBy(*KEY).agg(F.count("*").alias("messages"))


def merge_actions(target: DataFrame, touched: DataFrame) -> DataFrame:
    """Per key in ``touched``: ``update`` when the target has it, else ``insert``.

    Only target keys that a message touches are looked at: the target is
    semi-joined with the touched keys (broadcast when they are few), so the
    whole target is never shuffled.
    """
    existing = (
        target.select(*KEY)
        .join(touched.select(*KEY), on=list(KEY), how="left_semi")
        .distinct()
        .withColumn("_exists", F.lit(True))
    )
    return touched.join(existing, on=list(KEY), how="left").select(
        *KEY,
        F.when(F.col("_exists"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        "messages",
    )


def field_status(field: str) -> Column:
    """``absent`` when never set, ``null`` when set to null, else ``value``."""
    return (
        F.when(~_has(field), F.lit("absent"))
        .when(F.col(field).isNull(), F.lit("null"))
        .otherwise(F.lit("value"))
    )


def store_scan(store: DataFrame) -> DataFrame:
    """Each record with the status of each measure."""
    return store.select(
        *KEY,
        *MEASURES,
        *[field_status(m).alias(f"{m}_status") for m in MEASURES],
    )


def field_presence(store: DataFrame) -> DataFrame:
    """Per measure and status, the number of records (one scan, partial counts)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("field"), field_status(m).alias("status")) for m in MEASURES
    ]))
    return (
        store.select(pairs.alias("_p"))
        .groupBy(F.col("_p.field").alias("field"), F.col("_p.status").alias("status"))
        .agg(F.count("*").alias("records"))
    )
