"""Uniform access to a job's input tables, regardless of where they are stored."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from feedwatch.sources.schemas import TABLE_SCHEMAS, conform_to_schema, get_key_column
from feedwatch.sources.stored import KeyedTable, StoredTable
from feedwatch.sources.workspace import path_exists

# Output path suffixes used by merges and archives, loads, and the batch stream, respectively.
_STORED_TABLE_SUFFIXES = ("", "/clean", "/batches")


class TableNotFoundError(LookupError):
    """Raised when a required table is missing from the source."""


def _table(name: str, doc: str) -> property:
    return property(lambda tables: tables[name], doc=doc)


class Tables:
    """Lazily loads each table and conforms it to its declared schema.

    Args:
        loader: Returns the DataFrame for a physical table name, such as ``batch_txn``.
    """

    feeds = _table(
        "batch_config", "One row per recurring set of files and its workflow."
    )
    files = _table("batch_config_dtl", "One row per file that a feed expects.")
    batches = _table("batch_txn", "One row per occurrence of a feed.")
    receipts = _table(
        "batch_txn_dtl", "One row per file arrival; rows may be repeated."
    )
    code_families = _table("look_up_typ_cd", "One row per kind of code.")
    codes = _table("look_up_typ_val", "One row per code, with its label.")
    batch_changes = _table(
        "batch_txn_changes", "The batches' change log; rows may be repeated."
    )
    messages = _table("inbound_messages", "Reported exceptions; rows may be repeated.")
    message_schemas = _table("message_schemas", "One row per named JSON Schema.")
    bundles = _table(
        "bundle_messages", "Messages with nested bodies; rows may be repeated."
    )
    bundle_schemas = _table(
        "bundle_schemas", "One row per named JSON Schema of a nested body."
    )
    outbox = _table(
        "outbox_messages", "Events handed to the publisher; rows may be repeated."
    )
    routes = _table("queue_routes", "One row per queue, with its address.")
    attempts = _table("send_attempts", "The log of sends; rows may be repeated.")

    def __init__(self, loader: Callable[[str], DataFrame]) -> None:
        self._load = loader
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(
                self._load(name), TABLE_SCHEMAS[name]
            )
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a new ``Tables`` with the given overrides, keyed by physical table name."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])


type Source = str | Tables | Mapping[str, Source]


def load_tables(spark: SparkSession, source: Source) -> Tables:
    """Load tables from a folder, an existing ``Tables``, or a mapping of table name to source.

    In a folder, each table is read from ``<name>.parquet``, falling back to the current rows that a
    load, merge or streaming job has stored under ``<name>``.
    """
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(
            lambda name: load_tables(spark, _get_table_source(name, source))[name]
        )
    return Tables(lambda name: _read_table_from_folder(spark, source, name))


def load_catalog_tables(spark: SparkSession, namespace: str) -> Tables:
    """Load tables registered in the session's catalog as ``<namespace>.<name>``."""
    return Tables(lambda name: spark.table(f"{namespace}.{name}"))


def _get_table_source(name: str, sources: Mapping[str, Source]) -> Source:
    if name not in sources:
        raise TableNotFoundError(f"no source is given for {name}")
    return sources[name]


def _read_table_from_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if path_exists(spark, f"{folder}/{name}.parquet"):
        return spark.read.parquet(f"{folder}/{name}.parquet")
    for suffix in _STORED_TABLE_SUFFIXES:
        path = f"{folder}/{name}{suffix}"
        keyed_table = KeyedTable(
            spark, path, TABLE_SCHEMAS[name], [get_key_column(name)]
        )
        if keyed_table.live_labels():
            return keyed_table.read()
        if (stored_table := StoredTable(spark, path, TABLE_SCHEMAS[name])).labels():
            return stored_table.read()
    raise TableNotFoundError(
        f"{folder} holds neither {name}.parquet nor a stored table {name}"
    )
