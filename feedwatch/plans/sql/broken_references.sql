SELECT table_name, row_sk, 'unknown_feed' AS problem
FROM {{metadata_rows}} r ANTI JOIN batch_config USING (batch_config_sk)
UNION
SELECT 'batch_txn_dtl', batch_txn_dtl_sk, 'unknown_batch'
FROM batch_txn_dtl ANTI JOIN batch_txn USING (batch_txn_sk)
UNION
SELECT 'batch_txn_dtl', batch_txn_dtl_sk, 'unknown_file'
FROM batch_txn_dtl ANTI JOIN batch_config_dtl USING (batch_config_dtl_sk)
UNION
SELECT 'batch_txn_dtl', batch_txn_dtl_sk, 'batch_of_other_feed'
FROM batch_txn_dtl r JOIN batch_txn b USING (batch_txn_sk)
WHERE r.batch_config_sk <> b.batch_config_sk
UNION
SELECT 'batch_txn_dtl', batch_txn_dtl_sk, 'file_of_other_feed'
FROM batch_txn_dtl r JOIN batch_config_dtl e USING (batch_config_dtl_sk)
WHERE r.batch_config_sk <> e.batch_config_sk
