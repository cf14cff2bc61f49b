"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sort_array,
    transform,
)

from feedwatch.llm import mixing, packing, quality, simhash
from feedwatch.llm.documents import assign_fold, read_table, vocabulary_path
from feedwatch.llm.embedding_dedup import embedding_components
from feedwatch.llm.language import LanguageModel, fit_languages
from feedwatch.llm.license_scan import scan_licenses
from feedwatch.llm.line_dedup import dedup_lines
from feedwatch.llm.segmentations import read_pieces

MIX = {"weights": (5, 2, 1), "share": 1.5, "max_repeats": 2}
SIMHASH = {"shingle_words": 3, "radius": 2}
SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 1
QUALITY_THRESHOLD = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    plan_df = mixing.plan_mix(read_table(spark, data_dir, "documents"), **MIX)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a CRC32 checksum."""
    tokenizer_file = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    pieces_df = packing.tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    checksums_df = pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return packing.pack_pieces(checksums_df, SEQUENCE_TOKENS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, detected licenses and match locations."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    license_names = sort_array(array_distinct("matches.license"))
    return scanned_df.select(
        "doc_id",
        "digest",
        array_join(license_names, ",").alias("licenses"),
        _format_struct_array(col("matches"), "scope", "number", "license").alias(
            "matches"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    train_labels_df = read_table(spark, data_dir, "labels").filter(assign_fold() != 0)
    model = quality.fit_quality(
        quality.labelled_texts(docs, train_labels_df, "quality")
    )
    scored_df = docs.select("doc_id", _is_held_out(), model.score(spark).alias("score"))
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of embeddings linked by a cosine similarity of at least 0.9."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = docs.select(
        "doc_id", language_model(docs).predict(spark).alias("guess")
    )
    lang = col("guess.lang").alias("lang_pred")
    return predictions_df.select("doc_id", _is_held_out(), lang, "guess.score")


def language_model(docs: DataFrame, tokenizer_dir: str | None = None) -> LanguageModel:
    """Fit a language identification model on the training folds with a multilingual vocabulary."""
    pieces = read_pieces(vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return fit_languages(docs.filter(assign_fold() != 0), pieces)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and component, linking pairs within Hamming distance 2."""
    components_df = simhash.simhash_components(
        read_table(spark, data_dir, "documents"), **SIMHASH
    )
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return components_df.select("doc_id", hex_fingerprint, "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(texts_df)


def _is_held_out() -> Column:
    return assign_fold().eqNullSafe(0).alias("held_out")


def _format_struct_array(entries: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields by colons and entries by commas."""
    formatted = transform(
        entries, lambda entry: concat_ws(":", *(entry[name] for name in fields))
    )
    return array_join(formatted, ",")
