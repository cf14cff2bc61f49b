"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written to shared storage as
Parquet and read back, so losing an executor never recomputes an earlier stage. All stages except
the last preserve the input columns.

Every stage accepts nulls in any column, texts of any length, duplicate rows, extra columns and
empty tables. Their handling is summarized below and documented in full on each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from feedwatch.llm import queries
from feedwatch.llm.documents import WORD, read_table
from feedwatch.llm.language import filter_by_language
from feedwatch.llm.line_dedup import dedup_lines
from feedwatch.llm.mixing import mix_sources
from feedwatch.llm.simhash import drop_near_duplicates
from feedwatch.llm.steps import materialize_step
from feedwatch.sources.workspace import scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labeled languages.

    Documents whose text is null or has no letters are dropped. If there are no usable training
    labels, all are dropped. A document's own ``lang`` is neither used by the filter nor modified.
    """
    return filter_by_language(docs, queries.language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one line from each group of near-duplicates and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those that had none to begin with are kept.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        dedup_lines(
            docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
        )
        .filter((col("lines_removed") == 0) | col("text").rlike(WORD))
        .select(*(row[name].alias(name) for name in docs.columns))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single document, the one with the smallest id, per SimHash near-duplicate group."""
    return drop_near_duplicates(docs, **queries.SIMHASH)


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    return mix_sources(docs, **queries.MIX)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences; one row per segment."""
    return queries.packing_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("mix_sources", mix_corpus),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark, keep_last=True):
            docs = materialize_step(stage(spark, docs, sf_dir), name)
    return docs
