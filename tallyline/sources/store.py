"""Keyed store layout: a base table and the folded writes of each streaming batch.

::

    <base>                                     the table the store started from (optional)
    <root>/writes/consumer=C/batch_id=N/       the folded writes of batch N of consumer C

A consumer is one streaming checkpoint: batch numbers start again at 0 with a new
checkpoint, so each has a folder of its own.  A streaming batch writes only its
own folded writes, overwriting its folder, so a replayed batch replaces rather
than repeats itself and no batch rewrites the store.  Reading applies all writes to
the base with the field-level merge.  When they have become many, ``compact_store``
writes the whole store as one table, the base of a new store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.operators.store import (
    KEY,
    STORE_COLUMNS,
    apply_patches,
    canonical_rows,
    fold_store_rows,
    public_view,
    stored_rows,
)

STORE_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("deaths", T.IntegerType()),
    T.StructField("confirmed", T.IntegerType()),
    T.StructField("_present", T.ArrayType(T.StringType())),
    T.StructField("deaths_seq", T.LongType()),
    T.StructField("confirmed_seq", T.LongType()),
])
WRITES_SCHEMA = T.StructType([*STORE_SCHEMA.fields, T.StructField("consumer", T.StringType()), T.StructField("batch_id", T.LongType())])
DEFAULT_CONSUMER = "main"


@dataclass(frozen=True)
class StoreLocation:
    root: str
    base: str | None = None

    @property
    def writes(self) -> str:
        return f"{self.root}/writes"


def store_at(root: str, base: str | None = None) -> StoreLocation:
    """A store kept under ``root``, starting from the table at ``base`` if given."""
    return StoreLocation(root=root.rstrip("/"), base=base)


def write_batch(rows: DataFrame, store: StoreLocation, batch_id: int, consumer: str = DEFAULT_CONSUMER) -> None:
    """Write (or replace) the folded writes of one batch of ``consumer``."""
    rows.select(*STORE_COLUMNS).write.mode("overwrite").parquet(f"{store.writes}/consumer={consumer}/batch_id={batch_id}")


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``; empty when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_store_rows(spark: SparkSession, store: StoreLocation, keys: DataFrame | None = None,
                    before: tuple[str, int] | None = None) -> DataFrame:
    """Canonical store rows (with per-field ``seq``), one per key.

    With ``keys``, only the records of those keys.  With ``before``, a consumer and
    a batch, the store as it was before that batch.
    """
    def wanted(rows: DataFrame) -> DataFrame:
        return rows if keys is None else rows.join(keys.select(*KEY), on=list(KEY), how="left_semi")

    writes = read_if_exists(spark, store.writes, WRITES_SCHEMA)
    if before is not None:
        writes = writes.where(~((F.col("consumer") == before[0]) & (F.col("batch_id") >= before[1])))
    writes = wanted(writes.select(*STORE_COLUMNS))
    if store.base is None:
        return fold_store_rows(writes)
    return apply_patches(wanted(stored_rows(spark.read.parquet(store.base))), writes)


def read_store(spark: SparkSession, store: StoreLocation) -> DataFrame:
    """The store as users see it: ``state, date, deaths, confirmed, _present``."""
    return public_view(read_store_rows(spark, store))


def compact_store(spark: SparkSession, store: StoreLocation, table: str) -> None:
    """Write the whole store as one new table at ``table``; the old store stays as it is.

    A later store can start from it (``store_at(new_root, base=table)``).  Writes
    carry their ``seq``, so messages consumed again on top of it change nothing.
    """
    read_store_rows(spark, store).write.parquet(table)


def read_table_of_store(spark: SparkSession, table: str) -> DataFrame:
    """The public rows of a table written by ``compact_store``."""
    return public_view(canonical_rows(spark.read.schema(STORE_SCHEMA).parquet(table)))
