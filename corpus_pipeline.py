"""From raw documents to training sequences.

Toxic documents go, one of each group of near copies stays, secrets are masked,
sources are mixed to their target weights, and what results is packed into
sequences.  Each stage takes the session, the documents that the stage before
kept, and the folder of tables; its result is written and reread before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.jaccard_join import one_per_group
from tallyline.llm.mixing import mixed_documents
from tallyline.llm.packing import packed_pieces
from tallyline.llm.queries import tokenizer_path
from tallyline.llm.secret_ledger import without_secrets
from tallyline.llm.staging import staged
from tallyline.llm.toxicity import without_toxic
from tallyline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packed_pieces(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``tables_dir``; returns the packed pieces."""
    result = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        result = staged(stage(spark, result, tables_dir), name)
    return result
