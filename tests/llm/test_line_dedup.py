"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from feedwatch.llm import minhash, minhash_arrays, queries
from feedwatch.llm.documents import read_table
from feedwatch.llm.line_dedup import LineMatchConfig, dedup_lines
from tests.llm.classes import find_connected_components
from tests.llm.corpus import make_documents, generate_text, sort_rows, split_words


def get_shingles(line: str) -> set[str]:
    return {line[start : start + 9] for start in range(max(len(line) - 8, 1))}


def jaccard_similarity(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_dedup(texts: list[str]) -> list[str]:
    lines = [
        (doc_index, line)
        for doc_index, text in enumerate(texts)
        for line in text.split("\n")
    ]
    shingles = {
        i: get_shingles(line) for i, (_, line) in enumerate(lines) if split_words(line)
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0.7 < len(shingles[a]) / len(shingles[b]) < 1.4
        and jaccard_similarity(shingles[a], shingles[b]) >= 0.8
    ]
    deduped_lines = [[] for _ in texts]
    for i, root in enumerate(find_connected_components(len(lines), edges)):
        if i == root:
            deduped_lines[lines[i][0]].append(lines[i][1])
    return list(map("\n".join, deduped_lines))


def random_string(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(string.ascii_letters + "é\U0001f600", k=length))


@pytest.mark.parametrize("in_numpy", [False, True])
def test_near_duplicate_clusters_and_chains_match_brute_force(
    spark, runs_python, in_numpy
):
    rng = random.Random(10)
    base_words = generate_text(rng, 50).split()
    base_text = random_string(rng, 500)
    lines = [base_text[start : start + 200] for start in range(0, 300, 15)] + [
        "",
        "  ",
        "ok",
        "ok",
        "OK",
    ] * 2
    lines += [
        " ".join(
            generate_text(rng, 1) if rng.random() < 0.05 else w for w in base_words
        )
        for _ in range(250)
    ]
    lines += [generate_text(rng, rng.randint(1, 30)) for _ in range(120)] + [
        "no " * n for n in range(4, 9)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    config = LineMatchConfig(bands=24, tile_rows=16, in_numpy=in_numpy)
    result_df = dedup_lines(make_documents(spark, list(enumerate(texts))), config)
    assert [row.text for row in sorted(result_df.collect())] == reference_dedup(texts)
    assert runs_python(result_df) == in_numpy


def test_matches_brute_force_on_sample_data(spark, small_dir):
    docs = sorted(read_table(spark, small_dir, "documents").collect())
    actual = sorted(queries.deduplicated_lines(spark, small_dir).collect())
    assert [row.text for row in actual] == reference_dedup([doc.text for doc in docs])
    assert [row.lines_removed for row in actual] == [
        len(doc.text.splitlines()) - len(row.text.splitlines())
        for doc, row in zip(docs, actual)
    ]


def test_deduplicated_lines_query_runs_without_python_workers(
    spark, tmp_path, runs_python
):
    line = random_string(random.Random(16), 200)
    docs_df = make_documents(spark, [(1, line), (2, f"{line}!\nfresh")])
    docs_df.write.save(f"{tmp_path}/documents.parquet", "parquet")
    result_df = queries.deduplicated_lines(spark, str(tmp_path))
    assert sorted(result_df.collect()) == [
        (1, line, 0),
        (2, "fresh", 1),
    ] and not runs_python(result_df)


@pytest.mark.parametrize("shingles", [9, 45, 450])
def test_pairs_at_threshold_share_an_lsh_band(spark, shingles):
    rng = random.Random(11)
    base_texts = [random_string(rng, shingles * 10 // 9 + 8) for _ in range(400)]
    texts = [
        text
        for base in base_texts
        for text in (base[: shingles + 8], base[-shingles - 8 :])
    ]
    rows = list(enumerate(texts))
    assert jaccard_similarity(get_shingles(rows[0][1]), get_shingles(rows[1][1])) == 0.8
    banded_rows = sorted(
        minhash.with_bands(make_documents(spark, rows), "text", 9, 10, 4).collect()
    )
    shares_band = [
        bool({*a.bands} & {*b.bands}) for a, b in zip(banded_rows, banded_rows[1:])
    ]
    assert np.mean(shares_band[::2]) >= 0.98 and not any(shares_band[1::2])


def test_spark_and_numpy_produce_same_bands_and_exact_similarities(spark):
    base_text = random_string(random.Random(14), 3_000) + "ab" * 50
    starts_and_sizes = [
        (0, 1),
        (1, 1),
        (5, 8),
        (9, 9),
        (0, 12),
        (0, 3_100),
        (2_990, 70),
    ]
    starts_and_sizes += [(size, size) for size in range(38, 76)]
    pairs = [
        (base_text[start : start + n], base_text[start + n // 9 : start + n + 1])
        for start, n in starts_and_sizes
    ]
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, ["number", "text", "other"]).coalesce(1)
    expected = [
        (pair_id, jaccard_similarity(*map(get_shingles, pair)))
        for pair_id, *pair in rows
    ]
    bands = sorted(minhash.with_bands(pairs_df, "text", 9, 10, 4).collect())
    assert minhash_arrays.with_bands(pairs_df, "text", 9, 10, 4).collect() == bands
    for hashing in (minhash, minhash_arrays):
        assert (
            sorted(hashing.with_similarity(pairs_df, "text", "other", 9).collect())
            == expected
        )


@pytest.mark.parametrize("chars", [1, 9])
def test_shingle_hashes_match_reference_for_any_text_length(spark, chars):
    base_text = random_string(random.Random(15), 140)
    rows = [(size, base_text[:size]) for size in range(len(base_text))]
    texts_df = spark.createDataFrame(rows, ["size", "text"]).repartition("size")
    hashed_df = minhash.with_shingles(texts_df, ["text"], chars)
    assert (
        hashed_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    actual = {
        size: {value % 2**64 for value in hashes}
        for size, hashes in hashed_df.collect()
    }
    for size, text in rows:
        shingles = [
            text[start : start + chars] for start in range(max(size - chars + 1, 1))
        ]
        assert actual[size] == {
            xxh64_intdigest(shingle.encode("utf-32-be"), 42) for shingle in shingles
        }


@pytest.mark.parametrize("hashing", [minhash, minhash_arrays])
def test_parity_sketches_never_underestimate_jaccard_similarity(spark, hashing):
    base_text = random_string(random.Random(12), 4_000)
    texts = [
        base_text[start : start + size]
        for size in (3, 60, 400, 3_000)
        for start in (0, 1, 40, 700)
    ]
    texts_df = spark.createDataFrame(list(enumerate(texts)), ["node", "text"])
    sketches = hashing.parity_sketches(texts_df, 9).collect()
    pairs_df = spark.createDataFrame(list(combinations(sketches, 2)), ["a", "b"])
    total_size_col = col("a.size") + col("b.size")
    upper_bound_col = minhash.jaccard_upper_bound(
        total_size_col, col("a.sketch"), col("b.sketch")
    )
    for a, b, total_size, upper_bound in pairs_df.select(
        "a.node", "b.node", total_size_col, upper_bound_col
    ).collect():
        similarity = jaccard_similarity(get_shingles(texts[a]), get_shingles(texts[b]))
        assert similarity <= upper_bound and (
            total_size > 200 or upper_bound < similarity + 0.1
        )


@pytest.mark.parametrize("in_numpy", [False, True])
def test_handles_edge_cases(spark, odd_docs, in_numpy):
    [long_line] = odd_docs.filter("doc_id = 4").select("text").first()
    extra_rows = [
        (0, "ka\n\nfresh\nfresh\n"),
        (8, f"{long_line}!"),
        (None, "fresh"),
        (8, "ka"),
    ]
    docs_df = odd_docs.unionByName(
        make_documents(spark, extra_rows), allowMissingColumns=True
    )
    docs_df = docs_df.withColumn("lines_removed", lit("stale"))
    result_df = dedup_lines(docs_df, LineMatchConfig(in_numpy=in_numpy))
    assert result_df.columns == [*odd_docs.columns, "lines_removed"]
    rows = result_df.collect()
    assert sort_rows(r[:-1] for r in rows if not r.lines_removed) == sort_rows(
        odd_docs.collect()
    )
    changed_rows = [
        (row.doc_id, row.text, row.lines_removed) for row in rows if row.lines_removed
    ]
    assert sort_rows(changed_rows) == sort_rows(
        [(0, "\nfresh\n", 2), (8, "", 1), (None, "", 1), (8, "", 1)]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert dedup_lines(no_docs).collect() == []
