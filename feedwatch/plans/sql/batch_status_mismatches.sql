WITH counted AS (
    SELECT batch_txn_sk, batch_config_sk, batch_txn_sts_sk AS status, count(*) AS due_count,
           count(*) FILTER (NOT is_received) AS missing_count
    FROM {{batch_file_pairs}}
    WHERE is_due
    GROUP BY ALL
)
SELECT batch_txn_sk, batch_config_sk,
       if(status = 100011, 'open_but_complete', 'completed_but_incomplete') AS finding,
       due_count, missing_count
FROM counted
WHERE status = 100011 AND missing_count = 0 OR status = 100012 AND missing_count > 0
