"""Scratch directories and file system helpers for the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one, since
    no machine's own disk is visible to the others or outlives it.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_temp_root()
    return f"{root.rstrip('/')}/feedwatch/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="feedwatch-")


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate sizes.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    _materialized_paths.get([]).append(path)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created in this scope.

    DataFrames backed by them become unusable. With ``keep_last``, the last directory is retained
    as the scope's result and handed to the enclosing scope, if any.
    """
    created_paths: list[str] = []
    token = _materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        if keep_last and created_paths:
            _materialized_paths.get([]).append(created_paths.pop())
        for path in created_paths:
            file_system, hadoop_path = _get_filesystem_and_path(spark, path)
            file_system.delete(hadoop_path, True)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names on any Hadoop file system, or ``[]`` if missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Format the paths as "{a,b}" in the JVM to fetch them in one Py4J call, not several per entry.
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(hadoop_path))
    if not len(paths):
        return []
    listing = apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, such as ``hdfs://host/path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return str(file_system.makeQualified(hadoop_path))


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
