SELECT batch_txn_sk, b.batch_config_sk,
       batch_txn_expct_file_cnt AS stored_expected, count(is_received) AS actual_expected,
       batch_txn_recv_file_cnt AS stored_received, count(*) FILTER (is_received) AS actual_received
FROM batch_txn b
LEFT JOIN {{batch_file_pairs}} p USING (batch_txn_sk)
GROUP BY batch_txn_sk, b.batch_config_sk, stored_expected, stored_received
HAVING stored_expected IS DISTINCT FROM actual_expected
    OR stored_received IS DISTINCT FROM actual_received
