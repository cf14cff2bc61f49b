SELECT batch_txn_sk, batch_config_sk, count(*) AS file_count, max(arrived) AS complete_at,
       last(batch_config_dtl_sk ORDER BY arrived, batch_config_dtl_sk) AS last_file_sk
FROM {{batch_file_pairs}}
GROUP BY ALL
HAVING count(arrived) = count(*)
