"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own probability distribution over the subword pieces of a fixed, public
vocabulary. A word's likelihood is the sum over all its segmentations (Kudo, 2018), computed with
the forward algorithm, and a text's likelihood is the product over its lower-cased words. The
probabilities are fitted by expectation maximisation on the word counts of all training documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct

from feedwatch.llm.batches import (
    BATCH_BYTES,
    map_text_batches,
    slice_by_size,
    limit_arrow_batch_size,
)
from feedwatch.llm.documents import sanitize_text
from feedwatch.llm.segmentations import iter_lattices, build_piece_trie
from feedwatch.llm.steps import materialize_step
from feedwatch.llm.words import WordCache, dictionary_encode_words, cache_per_worker

UNDETERMINED = "und"

_SLICE_BYTES = 2 * BATCH_BYTES
_LARGEST_MODEL_BYTES = 1 << 30


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``log_probs`` has shape (pieces, languages), regardless of corpus size."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    trie: pd.Series

    def predict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct of the full text's most likely ``lang`` and its posterior ``score``.

        Ties go to the first language in code point order. Returns ``und`` with a score of 0 if the
        text is null or contains no letters, or if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        labels = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        get_scorer = cache_per_worker(spark, TextScorer, self.trie, self.log_probs)

        def predict_batch(texts: pa.Array) -> pa.Array:
            log_joint = get_scorer().log_likelihoods(texts) + log_priors
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
            best = pa.array(labels).take(
                np.where(has_letter, log_joint.argmax(axis=1), len(labels) - 1)
            )
            return pa.StructArray.from_arrays(
                [best, posterior * has_letter], ["lang", "score"]
            )

        # Each distinct word in a slice needs a score per language, so more languages need smaller slices.
        slice_bytes = _SLICE_BYTES // (1 + len(self.languages) // 32)
        return map_text_batches(
            predict_batch, "lang string, score double", text, slice_bytes=slice_bytes
        )


def fit_languages(
    docs: DataFrame,
    pieces: Sequence[bytes],
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns; other columns are ignored.

    Rows with a null language are skipped, null texts are treated as empty, and duplicate rows are
    each counted. Empty input produces a model with no languages.

    Args:
        docs: The training documents.
        pieces: The vocabulary, which must include every single byte; see ``read_pieces``.
        iterations: Number of expectation maximisation passes, starting from uniform probabilities.
        smoothing: Fraction of each language's probability mass spread uniformly over all pieces.
    """
    labelled = docs.where(isnotnull("lang")).select(
        "lang", sanitize_text().alias("text")
    )
    max_languages = _LARGEST_MODEL_BYTES // (
        np.dtype(np.float32).itemsize * len(pieces)
    )
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model of over {max_languages} languages is too large to broadcast"
        )
    languages = list(doc_counts)
    trie = build_piece_trie(pieces)
    log_priors = np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values()))
    log_probs = np.full((len(pieces), len(languages)), -np.log(len(pieces)), np.float32)
    word_counts = materialize_step(_word_counts(labelled, languages), "words")
    for _ in range(iterations if languages else 0):
        counts = _expected_counts(word_counts, trie, log_probs)
        probs = counts / np.maximum(counts.sum(axis=0), 1)
        log_probs = np.log((1 - smoothing) * probs + smoothing / len(pieces)).astype(
            np.float32
        )
    return LanguageModel(languages, log_priors, log_probs, trie)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all) with at least ``min_score``."""
    prediction = model.predict(docs.sparkSession)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return docs.where(
        prediction["lang"].isin(sorted(allowed)) & (prediction["score"] >= min_score)
    )


class TextScorer:
    """Scores texts in every language, running the forward algorithm once per distinct word."""

    def __init__(self, trie: pd.Series, log_probs: np.ndarray) -> None:
        self._trie = trie
        self._log_probs = log_probs
        self._width = log_probs.shape[1]
        self._memo = WordCache()

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text in each language."""
        words, codes, text_indices = dictionary_encode_words(pc.utf8_lower(texts))
        scores = (
            self._memo.values(words, self._weighed)
            .flatten()
            .to_numpy()
            .reshape(-1, self._width)
        )
        return np.column_stack(
            [np.bincount(text_indices, col[codes], len(texts)) for col in scores.T]
        )

    def _weighed(self, words: pa.Array) -> pa.Array:
        scores = np.empty((len(words), self._width), self._log_probs.dtype)
        for chunk, lattice in iter_lattices(words, self._trie, self._width):
            scores[chunk] = lattice.log_likelihoods(self._log_probs)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), self._width)


def _word_counts(labelled: DataFrame, languages: list[str]) -> DataFrame:
    """Return the ``count`` of each ``word`` per ``language``, an index into ``languages``."""
    limit_arrow_batch_size(labelled.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in slice_by_size(
                    pc.binary_length(texts).to_numpy(), _SLICE_BYTES
                ):
                    words, codes, _ = dictionary_encode_words(
                        pc.utf8_lower(texts[chunk])
                    )
                    lang_ids = np.full(len(words), languages.index(lang), np.int32)
                    counts = np.bincount(codes, minlength=len(words))
                    yield pa.record_batch(
                        {"language": lang_ids, "word": words, "count": counts}
                    )

    partial_counts = labelled.mapInArrow(
        count_words, "language int, word string, count bigint"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _expected_counts(
    word_counts: DataFrame, trie: pd.Series, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language over all word segmentations (the E-step)."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast((trie, log_probs))

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, log_probs = broadcast_model.value
        totals = np.zeros(log_probs.shape)
        for batch in batches:
            lang_ids = batch["language"].to_numpy()
            counts = batch["count"].to_numpy()
            for chunk, lattice in iter_lattices(batch["word"], trie):
                lattice.add_piece_counts(
                    totals, log_probs, lang_ids[chunk], counts[chunk]
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "uses": totals.flat[cells]})

    # Fixed-point decimal sums are order-independent, so reruns produce the same model.
    total_count = (
        F.sum(F.col("uses").cast("decimal(28, 6)")).cast("double").alias("uses")
    )
    summed = (
        word_counts.mapInArrow(count_pieces, "cell bigint, uses double")
        .groupBy("cell")
        .agg(total_count)
    )
    table = summed.toArrow()
    totals = np.zeros(log_probs.shape)
    totals.flat[table["cell"].to_numpy()] = table["uses"].to_numpy()
    broadcast_model.unpersist()
    return totals
