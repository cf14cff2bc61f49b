"""Readable names for the columns of the metadata tables."""

# Keys.
FEED = "batch_config_sk"
FILE = "batch_config_dtl_sk"
BATCH = "batch_txn_sk"
RECEIPT = "batch_txn_dtl_sk"
MESSAGE = "message_id"
EVENT = "event_id"
QUEUE = "queue_name"

# Feeds.
TENANT = "tenant_cd"
FEED_NAME = "batch_config_nm"
FEED_STATUS = "batch_config_sts_sk"
CHECK_INDICATOR = "batch_config_excp_chk_ind"
DECLARED_FILES = "batch_config_cnt"
FREQUENCY_HOURS = "batch_config_freq_hour"
SLA_HOURS = "batch_config_sla_hour"
TARGET_APP = "batch_config_trgt_app"
TARGET_OBJECT = "batch_config_trgt_obj_nm"
TARGET_SCRIPT = "batch_config_trgt_scrpt"
EMAIL_LIST = "batch_config_alert_email_list"

# Expected files.
FILE_NAME = "batch_config_dtl_src_file_nm"

# Batches.
STATUS = "batch_txn_sts_sk"
EXTRACT_DATE = "batch_txn_data_extract_dt"
WINDOW_BEGIN = "batch_txn_wndw_bgn_dt"
WINDOW_END = "batch_txn_wndw_end_dt"
EXPECTED_COUNTER = "batch_txn_expct_file_cnt"
RECEIVED_COUNTER = "batch_txn_recv_file_cnt"
BATCH_REASON = "batch_txn_excp_rsn_sk"
TRIGGER = "batch_txn_trgr_sts_cd_sk"
WAIT_HOURS = "batch_txn_max_wait_hours"

# Receipts.
NOTICE = "batch_txn_json_dtl"
RECEIPT_REASON = "batch_txn_dtl_excp_rsn_sk"

# Audit timestamps, present in most tables.
CREATED = "crt_dttm"
UPDATED = "upd_dttm"
SENT = "sent_dttm"
