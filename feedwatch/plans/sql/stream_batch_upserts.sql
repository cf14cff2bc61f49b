SELECT batch_config_sk, count(*) AS batches,
       count(*) FILTER (batch_txn_sts_sk = 100011) AS open_batches,
       count(*) FILTER (batch_txn_sts_sk = 100012) AS completed_batches,
       count(*) FILTER (batch_txn_sts_sk = 100013) AS failed_batches,
       max(batch_txn_sk) AS latest_batch_sk,
       last(batch_txn_wndw_end_dt + to_seconds((batch_txn_max_wait_hours * 3600)::BIGINT)
            ORDER BY batch_txn_sk) AS latest_deadline
FROM {{merge_batch_changes}}
GROUP BY batch_config_sk
