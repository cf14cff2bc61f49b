"""Shared utilities for multi-pass jobs."""

import json
from collections.abc import Iterable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from feedwatch.sources.workspace import materialize

_MATERIALIZE_CONF = {
    # Without this, shuffle files remain until the next garbage collection, so a multi-pass job
    # needs local disk for all of its shuffles rather than just the largest.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile larger methods. Above this limit Spark generates smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def materialize_step(
    df: DataFrame, label: str, unique_values: bool = False
) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark clean up its shuffle files.

    Set ``unique_values`` to skip Parquet dictionary encoding for unique data such as hashes.
    """
    conf = df.sparkSession.conf
    overrides = _MATERIALIZE_CONF | (
        {"parquet.enable.dictionary": "false"} if unique_values else {}
    )
    with ExitStack() as stack:
        for name, value in overrides.items():
            if (previous_value := conf.get(name, None)) is None:
                stack.callback(conf.unset, name)
            else:
                stack.callback(conf.set, name, previous_value)
            conf.set(name, value)
        return materialize(df, label)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the configured shuffle partition count before a CPU-intensive step.

    Without an explicit count, Spark coalesces partitions based on data size alone.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )
