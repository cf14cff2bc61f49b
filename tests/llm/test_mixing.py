"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict

import pytest

from feedwatch.llm import queries
from feedwatch.llm.documents import read_table
from feedwatch.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    split_words,
)


def reference_mixing_targets(
    sizes: dict, weights: dict, share: float, max_rate: float
) -> dict:
    capped = {}
    while True:
        remaining_budget = share * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: max_rate * sizes[source]
            for source in targets
            if targets[source] > max_rate * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target(spark, medium_dir, runs_python):
    docs_by_id = {
        row.doc_id: row for row in read_table(spark, medium_dir, "documents").collect()
    }
    result_df = queries.source_mix(spark, medium_dir)
    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        assert row.size == len(split_words(docs_by_id[row.doc_id].text))
        rows_by_source[docs_by_id.pop(row.doc_id).source].append(row)
    assert not docs_by_id and not runs_python(result_df)

    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in reference_mixing_targets(sizes, weights, 1.5, 2).items():
        rows, rate = rows_by_source[source], target / sizes[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert abs(sum(row.taken for row in rows) - target) < max(
            row.size for row in rows
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert all(abs(row.copies - rate) < 1 for row in rows)


def test_seeded_tie_breaking_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    docs_df = make_documents(
        spark,
        [
            (n, generate_text(rng, 10), None, ["a", None, "c"][n % 3])
            for n in range(300)
        ],
    )
    weights = {"a": 3, None: 1}
    baseline = sort_rows(plan_mix(docs_df, weights, share=0.6).collect())
    assert baseline == sort_rows(
        plan_mix(docs_df.repartition(7), weights, share=0.6).collect()
    )
    assert baseline != sort_rows(
        plan_mix(docs_df, weights, share=0.6, seed=1).collect()
    )
    copies_by_source = Counter()
    for _, source, *_, count in baseline:
        copies_by_source[source] += count
    assert copies_by_source == {"a": 135, None: 45, "c": 0}


def test_edge_case_rows_are_counted_and_preserved(odd_docs):
    plan = plan_mix(odd_docs, [1], share=5).collect()
    assert sort_rows(
        (row.doc_id, row.source, row.size, row.copies) for row in plan
    ) == sort_rows(
        (doc_id, source, len(split_words(text)), 2)
        for doc_id, text, _, source in make_edge_case_rows()
    )
    mixed_df = mix_sources(odd_docs, [1], share=5)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert sort_rows(mixed_df.collect()) == sort_rows(odd_docs.collect() * 2)


def test_samples_nothing_without_words_and_rejects_negative_weights(spark, no_docs):
    assert mix_sources(no_docs, [1]).collect() == []
    plan_df = plan_mix(make_documents(spark, [(1, None, None, "a")]), [1])
    assert sort_rows(plan_df.collect()) == [(1, "a", 0, 0, 0.0, 0)]
    with pytest.raises(ValueError):
        plan_mix(no_docs, [-1])
