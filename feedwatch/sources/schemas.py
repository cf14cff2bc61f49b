"""Input table schemas and helpers for validating DataFrames against them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
HOURS = DecimalType(9, 2)


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame lacks a required column or does not match the target schema."""


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Table and column names match the ingestion service's metadata database.
_AUDIT_COLUMNS = {
    "crt_by_user_id": TEXT,
    "upd_by_user_id": TEXT,
    "crt_dttm": TIME,
    "upd_dttm": TIME,
}

FEEDS_SCHEMA = build_schema(
    batch_config_sk=LONG,
    tenant_cd=TEXT,
    batch_config_nm=TEXT,
    batch_config_desc=TEXT,
    batch_config_cnt=INT,
    batch_config_sngl_file_ind=TEXT,
    batch_config_freq_hour=HOURS,
    batch_config_sla_hour=HOURS,
    lob_sk=LONG,
    batch_config_sts_sk=LONG,
    batch_config_load_prcss_nm_sk=LONG,
    batch_config_trgt_app=TEXT,
    batch_config_trgt_obj_nm=TEXT,
    batch_config_trgt_scrpt=TEXT,
    batch_config_alert_email_list=TEXT,
    batch_config_excp_chk_ind=TEXT,
    **_AUDIT_COLUMNS,
)
EXPECTED_FILES_SCHEMA = build_schema(
    batch_config_dtl_sk=LONG,
    batch_config_sk=LONG,
    batch_config_dtl_src_file_nm=TEXT,
    batch_config_dtl_src_file_typ_sk=LONG,
    **_AUDIT_COLUMNS,
)
BATCHES_SCHEMA = build_schema(
    batch_txn_sk=LONG,
    batch_config_sk=LONG,
    batch_txn_sts_sk=LONG,
    batch_txn_data_extract_dt=TIME,
    batch_txn_wndw_bgn_dt=TIME,
    batch_txn_wndw_end_dt=TIME,
    batch_txn_expct_file_cnt=INT,
    batch_txn_recv_file_cnt=INT,
    batch_txn_excp_rsn_sk=LONG,
    batch_txn_trgr_sts_cd_sk=LONG,
    batch_txn_max_wait_hours=HOURS,
    **_AUDIT_COLUMNS,
)
RECEIPTS_SCHEMA = build_schema(
    batch_txn_dtl_sk=LONG,
    batch_config_dtl_sk=LONG,
    batch_txn_sk=LONG,
    batch_config_sk=LONG,
    batch_txn_dtl_sts_sk=LONG,
    batch_txn_json_dtl=TEXT,
    batch_txn_dtl_excp_rsn_sk=LONG,
    **_AUDIT_COLUMNS,
)
LOOKUP_TYPES_SCHEMA = build_schema(
    look_up_typ_cd=TEXT, look_up_typ_cd_desc=TEXT, **_AUDIT_COLUMNS
)
LOOKUP_VALUES_SCHEMA = build_schema(
    look_up_typ_val_sk=LONG,
    look_up_typ_cd=TEXT,
    look_up_typ_val=TEXT,
    look_up_typ_val_desc=TEXT,
    **_AUDIT_COLUMNS,
)
BATCH_CHANGES_SCHEMA = StructType(
    [*build_schema(change_seq=LONG, change_op=TEXT, change_dttm=TIME), *BATCHES_SCHEMA]
)
MESSAGES_SCHEMA = build_schema(
    message_id=LONG,
    batch_config_sk=LONG,
    target_cd=TEXT,
    schema_nm=TEXT,
    body=TEXT,
    exception_type=TEXT,
    event_msg=TEXT,
    sent_dttm=TIME,
)
BUNDLES_SCHEMA = build_schema(
    message_id=LONG, batch_config_sk=LONG, schema_nm=TEXT, body=TEXT, sent_dttm=TIME
)
SCHEMA_REGISTRY_SCHEMA = build_schema(schema_nm=TEXT, schema_json=TEXT)
OUTBOX_SCHEMA = build_schema(
    event_id=TEXT, queue_name=TEXT, batch_config_sk=LONG, body=TEXT, crt_dttm=TIME
)
ROUTES_SCHEMA = build_schema(queue_name=TEXT, address=TEXT, fifo=FLAG)
ATTEMPTS_SCHEMA = build_schema(
    attempt_id=LONG, event_id=TEXT, sent_dttm=TIME, http_status=INT, error_text=TEXT
)

TABLE_SCHEMAS = {
    "batch_config": FEEDS_SCHEMA,
    "batch_config_dtl": EXPECTED_FILES_SCHEMA,
    "batch_txn": BATCHES_SCHEMA,
    "batch_txn_dtl": RECEIPTS_SCHEMA,
    "look_up_typ_cd": LOOKUP_TYPES_SCHEMA,
    "look_up_typ_val": LOOKUP_VALUES_SCHEMA,
    "batch_txn_changes": BATCH_CHANGES_SCHEMA,
    "inbound_messages": MESSAGES_SCHEMA,
    "message_schemas": SCHEMA_REGISTRY_SCHEMA,
    "outbox_messages": OUTBOX_SCHEMA,
    "queue_routes": ROUTES_SCHEMA,
    "send_attempts": ATTEMPTS_SCHEMA,
    "bundle_messages": BUNDLES_SCHEMA,
    "bundle_schemas": SCHEMA_REGISTRY_SCHEMA,
}
METADATA_TABLES = ("batch_config", "batch_config_dtl", "batch_txn", "batch_txn_dtl")


def get_key_column(table_name: str) -> str:
    """Return a table's key column, which is the first column of its declared schema."""
    return TABLE_SCHEMAS[table_name].names[0]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema columns present in ``df``, applying their declared names and types.

    Missing columns are omitted rather than filled with nulls, so only the jobs that need them
    fail.
    """
    if df.schema == schema:
        return df
    source_columns = {name.lower(): name for name in df.columns}
    present_fields = [field for field in schema if field.name in source_columns]
    return df.select(
        *(
            col(source_columns[field.name]).cast(field.dataType).alias(field.name)
            for field in present_fields
        )
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise ``SchemaMismatchError`` listing any required columns missing from ``df``."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise SchemaMismatchError(
            f"{table_name} lacks the column(s) {', '.join(missing_columns)}"
        )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` in the column order of ``schema``; raise if column names or types differ."""
    actual = df.dtypes
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if sorted(actual) != sorted(expected):
        raise SchemaMismatchError(
            f"rows do not fit the table: it needs {[x for x in expected if x not in actual]} "
            f"and has no place for {[x for x in actual if x not in expected]}"
        )
    return df if actual == expected else df.select(*schema.names)
