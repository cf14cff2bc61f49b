"""Definitions of a document's text, words and key, shared by the corpus operators.

A document is a row with a ``doc_id`` and a ``text``. Either may be null or duplicated.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace; return 0 for null text."""
    return regexp_count(sanitize_text(text), lit(WORD)).cast("bigint")


def document_key() -> Column:
    """Build the join key for per-document results from the document's id and text hash.

    The key is never null and distinguishes different texts with a shared or null id. Rows that
    match on both fields are treated as duplicates of one document.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name clashes."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def assign_fold(num_folds: int = 5) -> Column:
    """Assign a deterministic holdout fold from 0 to ``num_folds - 1``; null if the id is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
