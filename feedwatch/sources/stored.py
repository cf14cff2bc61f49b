"""Parquet tables with atomic, idempotent writes.

Each write goes to a new partition folder ``commit=<number>-<label>`` and becomes visible only once
Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so an interrupted job
leaves the table unchanged. Each table supports only one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit, max_by, struct
from pyspark.sql.types import StructType

from feedwatch.sources.schemas import FLAG, TEXT, enforce_schema, build_schema
from feedwatch.sources.workspace import list_folder, path_exists

logger = logging.getLogger(__name__)

_COMMIT_COLUMN = "commit"
_LABEL_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_COMMIT_FOLDER_PATTERN = re.compile(rf"{_COMMIT_COLUMN}=(\d+)-(.+)")


class StoredTable:
    """A table stored as labelled commits; a commit supersedes earlier ones with the same label."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = list(partition_by)
        self._finished: set[str] = set()

    def labels(self) -> list[str]:
        """Return the committed labels, oldest first."""
        return list(self._current_folders())

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` to the table. This is a no-op if ``label`` is already committed."""
        if label is None or label not in self.labels():
            self.replace(df, label or uuid.uuid4().hex)

    def replace(self, df: DataFrame, label: str = "all") -> None:
        """Commit ``df``, replacing any rows previously committed under ``label``."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        commit_number = 1 + max(
            (int(folder[1]) for folder in self._folders()), default=0
        )
        writer = enforce_schema(df, self.schema).write.partitionBy(*self._partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{_COMMIT_COLUMN}={commit_number:010d}-{label}")
        logger.info("committed %s to %s", label, self.path)

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read committed rows, optionally filtered by ``labels``. Later writes are not visible."""
        return self.read_with_commit(labels).drop(_COMMIT_COLUMN)

    def read_with_commit(self, labels: Collection[str] | None = None) -> DataFrame:
        """Return the same rows as ``read``, with a ``commit`` column that sorts in write order."""
        schema = StructType([*self.schema, *build_schema(commit=TEXT)])
        paths = [
            f"{self.path}/{folder}"
            for label, folder in self._current_folders().items()
            if labels is None or label in labels
        ]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths)

    def expired(self, versions: int = 1) -> list[str]:
        """Return the commit folders not needed to read the last ``versions`` table versions.

        These hold superseded commits or interrupted writes. An incomplete folder expires only
        after a later write has completed, since until then its write may still be in progress.
        """
        if versions < 1:
            raise ValueError("the current version must be kept")
        commits = [match for match in self._folders() if self._is_finished(match[0])]
        retained = set()
        for end in range(max(1, len(commits) - versions + 1), len(commits) + 1):
            folders_by_label = _get_latest_commits_by_label(commits[:end])
            retained.update(
                map(
                    folders_by_label.get,
                    _get_labels_since_last_snapshot(list(folders_by_label))
                    or folders_by_label,
                )
            )
        latest_folder = max(retained, default="")
        names = (match[0] for match in self._folders())
        return [
            f"{self.path}/{name}"
            for name in names
            if name < latest_folder and name not in retained
        ]

    def _folders(self) -> list[re.Match]:
        names = list_folder(self.spark, self.path)
        return [
            match for match in map(_COMMIT_FOLDER_PATTERN.fullmatch, names) if match
        ]

    def _current_folders(self) -> dict[str, str]:
        """Map each label to its latest completed commit folder, oldest first."""
        return _get_latest_commits_by_label(
            match for match in self._folders() if self._is_finished(match[0])
        )

    def _is_finished(self, name: str) -> bool:
        if name not in self._finished and path_exists(
            self.spark, f"{self.path}/{name}/_SUCCESS"
        ):
            self._finished.add(name)
        return name in self._finished


def _get_latest_commits_by_label(folders: Iterable[re.Match]) -> dict[str, str]:
    folders_by_label: dict[str, str] = {}
    for match in folders:
        folders_by_label.pop(match[2], None)
        folders_by_label[match[2]] = match[0]
    return folders_by_label


def _get_labels_since_last_snapshot(labels: list[str]) -> list[str]:
    snapshot_indices = [
        index for index, label in enumerate(labels) if label.startswith("full-")
    ]
    return labels[snapshot_indices[-1] :] if snapshot_indices else []


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the rows read back from storage."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts. Key matching is null-safe.

    An upsert writes only the changed rows as a delta; reads merge deltas into the latest snapshot.
    After ``max_deltas`` deltas, the next upsert compacts them into a snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_columns: Sequence[str],
        max_deltas: int = 16,
    ) -> None:
        self.schema = schema
        self._keys = list(key_columns)
        self._max_deltas = max_deltas
        self._commits = StoredTable(
            spark, path, StructType([*schema, *build_schema(removed=FLAG)])
        )

    def has(self, label: str) -> bool:
        """Return whether the upsert with this label has been applied."""
        return not {f"full-{label}", f"delta-{label}"}.isdisjoint(
            self._commits.labels()
        )

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deletes_df``, unless ``label`` is already applied.

        Each key may appear at most once across the two DataFrames.
        """
        label = label or uuid.uuid4().hex
        if self.has(label):
            return
        delta_df = enforce_schema(df, self.schema).withColumn("removed", lit(False))
        if deletes_df is not None:
            tombstones_df = deletes_df.select(*self._keys, lit(True).alias("removed"))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        live_labels = self.live_labels()
        if 0 < len(live_labels) <= self._max_deltas:
            self._commits.append(delta_df, f"delta-{label}")
        else:
            merged_df = self._overlay(self.read(), delta_df)
            self._commits.append(
                merged_df.withColumn("removed", lit(False)), f"full-{label}"
            )

    def read(self) -> DataFrame:
        """Return the current row for each key. Later upserts are not visible."""
        live_labels = self.live_labels()
        snapshot_df = self._commits.read(live_labels[:1]).drop("removed")
        if len(live_labels) <= 1:
            return snapshot_df
        if len(live_labels) == 2:
            return self._overlay(snapshot_df, self._commits.read(live_labels[1:]))
        value_columns = [
            name for name in self._commits.schema.names if name not in self._keys
        ]
        latest_changes_df = (
            self._commits.read_with_commit(live_labels[1:])
            .groupBy(*self._keys)
            .agg(max_by(struct(*value_columns), _COMMIT_COLUMN).alias("row"))
            .select(*self._keys, "row.*")
        )
        return self._overlay(snapshot_df, latest_changes_df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys_df``."""
        return self._join_keys(self.read(), keys_df, "left_semi")

    def live_labels(self) -> list[str]:
        """Return the labels of the latest snapshot and all subsequent deltas, in commit order."""
        return _get_labels_since_last_snapshot(self._commits.labels())

    def _overlay(self, snapshot_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        unchanged_df = self._join_keys(snapshot_df, delta_df, "left_anti")
        return unchanged_df.unionByName(
            delta_df.filter(~col("removed")).drop("removed")
        )

    def _join_keys(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        right_df = keys_df.select(
            *(col(key).alias(f"other_{key}") for key in self._keys)
        )
        return df.join(
            right_df, [equal_null(key, f"other_{key}") for key in self._keys], how
        )
