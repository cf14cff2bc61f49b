SELECT batch_txn_sk, * EXCLUDE (batch_txn_sk)
FROM batch_txn_dtl
WHERE batch_txn_sk IN (SELECT batch_txn_sk FROM {{open_batches}})
