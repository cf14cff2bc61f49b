SELECT *
FROM {{batches_with_deadline}}
WHERE batch_txn_sk IN (SELECT max(batch_txn_sk) FROM batch_txn GROUP BY batch_config_sk)
