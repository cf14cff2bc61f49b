SELECT 'batch_config' AS table_name, batch_config_sk AS row_sk, batch_config_sk, crt_dttm
FROM batch_config
UNION ALL
SELECT 'batch_config_dtl', batch_config_dtl_sk, batch_config_sk, crt_dttm FROM batch_config_dtl
UNION ALL
SELECT 'batch_txn', batch_txn_sk, batch_config_sk, crt_dttm FROM batch_txn
UNION ALL
SELECT 'batch_txn_dtl', batch_txn_dtl_sk, batch_config_sk, crt_dttm FROM batch_txn_dtl
