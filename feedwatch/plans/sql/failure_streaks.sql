WITH closed AS (
    SELECT *, count(*) FILTER (batch_txn_sts_sk = 100012)
                  OVER (PARTITION BY batch_config_sk ORDER BY batch_txn_sk) AS completed_so_far
    FROM batch_txn
    WHERE batch_config_sk IS NOT NULL AND batch_txn_sts_sk IN (100012, 100013)
), streaks AS (
    SELECT batch_config_sk, completed_so_far, min(batch_txn_sk) AS first_batch_sk,
           max(batch_txn_sk) AS last_batch_sk, count(*) AS failures,
           first(crt_dttm ORDER BY batch_txn_sk) AS started_at
    FROM closed
    WHERE batch_txn_sts_sk = 100013
    GROUP BY ALL
)
SELECT s.* EXCLUDE (completed_so_far), r.batch_txn_sk AS recovery_batch_sk,
       r.upd_dttm AS recovered_at
FROM streaks s
LEFT JOIN closed r
       ON r.batch_config_sk = s.batch_config_sk AND r.batch_txn_sts_sk = 100012
      AND r.completed_so_far = s.completed_so_far + 1
WHERE failures >= 2
