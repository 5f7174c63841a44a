"""The corpus operators applied to a folder of named tables.

Every function takes the session and the folder, reads whole tables and returns
one row per document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.cap_filters import similar_vectors
from tallyline.llm.jaccard_join import similar_documents
from tallyline.llm.mixing import mixed_sizes
from tallyline.llm.packing import packed_pieces
from tallyline.llm.perplexity import rule_verdicts
from tallyline.llm.pii import personal_data
from tallyline.llm.quality_model import quality_scores
from tallyline.llm.ranked_search import best_documents
from tallyline.llm.secret_ledger import secret_findings
from tallyline.llm.spelling import spelling_forms
from tallyline.llm.toxicity import toxicity_scores
from tallyline.llm.url_filter import url_verdicts
from tallyline.llm.warc import read_archives, write_archives
from tallyline.session import work_dir
from tallyline.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as compressed web archives and read them back, record by record."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many others it links to."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules and the perplexity band of their language."""
    return rule_verdicts(read_table(spark, tables_dir, "documents"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal vectors that each embedding belongs to."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixed_sizes(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document."""
    return secret_findings(read_table(spark, tables_dir, "documents"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packed_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path())


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data(read_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def word_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents, each with the more frequent word that it may be a misspelling of."""
    return spelling_forms(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return url_verdicts(read_table(spark, tables_dir, "pages"))
