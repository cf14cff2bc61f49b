"""Tests for language identification, with lattice sums checked by brute-force segmentation."""

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import when

from feedwatch.llm import queries
from feedwatch.llm.documents import assign_fold, read_table
from feedwatch.llm.language import fit_languages, filter_by_language
from feedwatch.llm.segmentations import Lattice, build_piece_trie
from feedwatch.llm.words import WordCache
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)

PIECES = [bytes([byte]) for byte in range(256)]
PIECES += [
    piece.encode()
    for piece in (" a", "ab", "aba", " abab", "é", "bé", "a ", "ka", "sch")
]
TRIE = build_piece_trie(PIECES)
LOG_PROBS = np.log(np.random.RandomState(0).rand(len(PIECES), 2))


def enumerate_segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(remaining[len(piece) :])
            )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=4))
def test_likelihoods_and_expected_counts_sum_over_all_segmentations(words):
    lattice = Lattice(pa.array(words), TRIE)
    languages = np.arange(len(words)) % 2
    actual = np.zeros_like(LOG_PROBS)
    expected = np.zeros_like(LOG_PROBS)
    lattice.add_piece_counts(actual, LOG_PROBS, languages, np.full(len(words), 3))
    for word, language, log_likelihoods in zip(
        words, languages, lattice.log_likelihoods(LOG_PROBS)
    ):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        probs = np.exp(
            [LOG_PROBS[segmentation].sum(axis=0) for segmentation in segmentations]
        )
        assert log_likelihoods == pytest.approx(np.log(probs.sum(axis=0)))
        for segmentation, posterior in zip(
            segmentations, probs[:, language] / probs[:, language].sum()
        ):
            np.add.at(expected[:, language], segmentation, 3 * posterior)
    assert actual == pytest.approx(expected)


@given(st.lists(st.sets(st.text("abc", max_size=3))), st.sampled_from([40, 4_000]))
def test_word_cache_matches_uncached_results(batches, capacity):
    cache = WordCache(capacity)
    for words in map(sorted, batches):
        actual = cache.values(pa.array(words, pa.string()), pa.compute.utf8_upper)
        assert actual.to_pylist() == [word.upper() for word in words]


def test_classifies_held_out_documents_without_label_leakage(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    actual = (
        queries.document_languages(spark, medium_dir).join(docs_df, "doc_id").collect()
    )
    assert len(actual) == docs_df.count() and all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean([row.lang_pred == row.lang for row in actual if row.held_out]) >= 0.98
    )
    relabeled_df = docs_df.limit(100).withColumn(
        "lang", when(assign_fold() == 0, "held").otherwise("seen")
    )
    assert queries.language_model(relabeled_df).languages == ["seen"]


def test_fit_predict_and_filter_handle_edge_cases(spark, odd_docs):
    rng = random.Random(8)
    clean_df = make_documents(
        spark, [(0, generate_text(rng, 200, lang), lang) for lang in SYLLABLES]
    )
    model = fit_languages(
        odd_docs.unionByName(clean_df, allowMissingColumns=True), PIECES
    )
    assert model.languages == ["aa", "bb", "cc"]
    texts = [
        generate_text(rng, 5, "cc").upper(),
        generate_text(rng, 5, "bb"),
        "12 + 3!",
        None,
        "",
    ]
    actual = sorted(
        make_documents(spark, list(enumerate(texts)))
        .select("doc_id", model.predict(spark))
        .collect()
    )
    assert [prediction.lang for _, prediction in actual] == [
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [prediction.score for _, prediction in actual] == pytest.approx(
        [1, 1, 0, 0, 0]
    )
    filtered_rows = filter_by_language(odd_docs, model).collect()
    assert sort_rows(filtered_rows) == sort_rows(
        row for row in odd_docs.collect() if (row.text or "").strip()
    )
    single_language_rows = filter_by_language(odd_docs, model, ["bb"]).collect()
    assert sort_rows(row[:4] for row in single_language_rows) == sort_rows(
        r for r in make_edge_case_rows() if r[2] == "bb"
    )


def test_tie_predicts_first_language_and_is_filtered_as_low_confidence(spark):
    docs_df = make_documents(spark, [(1, "ab ab", "zz"), (2, "ab ab", "yy")])
    model = fit_languages(docs_df, PIECES, iterations=1)
    assert docs_df.select(model.predict(spark)).distinct().collect() == [(("yy", 0.5),)]
    assert filter_by_language(docs_df, model).isEmpty()


def test_predicts_undetermined_without_training_data(spark, odd_docs, no_docs):
    model = fit_languages(no_docs, PIECES)
    assert odd_docs.select(model.predict(spark)).distinct().collect() == [
        (("und", 0.0),)
    ]
    assert (
        filter_by_language(no_docs, model).collect()
        == filter_by_language(odd_docs, model).collect()
        == []
    )
