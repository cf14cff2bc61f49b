"""Tests for materializing intermediate results."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from feedwatch.llm.steps import materialize_step


@pytest.mark.parametrize("unique_values", [True, False])
def test_toggles_dictionary_encoding_and_preserves_session_conf(spark, unique_values):
    original_conf = spark.conf.getAll
    df = materialize_step(
        spark.range(0, 1_000, 1, 1).selectExpr("id % 2 AS bit"), "bits", unique_values
    )
    [file_uri] = df.inputFiles()
    column_chunk = pq.read_metadata(urlparse(file_uri).path).row_group(0).column(0)
    assert (
        column_chunk.num_values == 1_000
        and column_chunk.has_dictionary_page != unique_values
    )
    assert spark.conf.getAll == original_conf
