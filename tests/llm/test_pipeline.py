"""End-to-end tests for the corpus pipeline stages."""

import random
from collections import Counter

from pyspark.sql.functions import length, lit

import corpus_pipeline
from feedwatch.llm.steps import materialize_step
from tests.llm.corpus import make_documents, generate_text
from tests.llm.test_packing import (
    assert_every_id_is_in_one_piece,
    validate_and_measure_sequences,
)


def test_each_stage_processes_previous_stage_output(spark, odd_docs):
    rng = random.Random(13)
    footer = generate_text(rng, 12)
    duplicate_text = generate_text(rng, 80)
    rows = [
        (n, f"{generate_text(rng, 60)}\n{footer}", "aa", f"site{n % 3}")
        for n in range(100, 140)
    ]
    rows += [
        (140, duplicate_text, "aa", "web"),
        (141, duplicate_text.upper(), "aa", "web"),
        (142, duplicate_text, "aa", "web"),
    ]
    rows += [(143, "1 2 3", "aa", "web")]
    docs_df = odd_docs.unionByName(
        make_documents(spark, rows), allowMissingColumns=True
    )
    docs_df = docs_df.withColumns(
        {"n_chars": length("text").cast("bigint"), "lines_removed": lit("")}
    )
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_step(stage(spark, docs_df, "unused"), name)
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["language_id"] == Counter(
        [4, 5, 6, 6, 7, 7, None, None, -(2**63), *range(100, 143)]
    )
    assert id_counts["language_id"] - id_counts["line_dedup"] == {142: 1}
    assert [row.doc_id for row in outputs["line_dedup"] if footer in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert id_counts["line_dedup"] - id_counts["simhash_dedup"] == {141: 1, 6: 1}
    assert set(outputs["mix_sources"]) <= set(outputs["simhash_dedup"])
    assert max(Counter(outputs["mix_sources"]).values()) == 2
    assert_every_id_is_in_one_piece(outputs["packing"], outputs["mix_sources"])
    validate_and_measure_sequences(outputs["packing"], 2048)


def test_empty_input_passes_through_all_stages(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
