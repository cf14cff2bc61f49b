SELECT batch_txn_sk, batch_config_sk, rank() OVER newest_first AS batch_rank
FROM batch_txn
WINDOW newest_first AS (PARTITION BY batch_config_sk ORDER BY batch_txn_sk DESC)
