SELECT * FROM batch_txn WHERE batch_txn_sts_sk IN (100012, 100013)
