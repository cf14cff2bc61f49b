"""Fixtures for testing corpus operators: edge-case inputs and query plan inspection."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from feedwatch.llm.steps import materialize_step
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize_step(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows())), "odd"
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize_step(make_documents(spark, []), "empty")


@pytest.fixture
def runs_python(monkeypatch):
    """Return a helper that checks whether a result or any materialized step uses Python workers."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    def uses_python_workers(result_df):
        plans = (
            df._jdf.queryExecution().executedPlan().toString()
            for df in [*written_dfs, result_df]
        )
        return any(re.search("Python|Pandas|Arrow|ExistingRDD", plan) for plan in plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return uses_python_workers
