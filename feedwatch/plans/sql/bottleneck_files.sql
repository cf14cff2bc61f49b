WITH arrivals AS (
    SELECT * FROM {{batch_file_pairs}} WHERE batch_txn_sts_sk = 100012 AND arrived IS NOT NULL
), compared AS (
    SELECT batch_txn_sk, a.batch_config_dtl_sk, a.batch_config_sk,
           min(epoch_us(a.arrived) - epoch_us(other.arrived)) AS behind_all_others
    FROM arrivals a JOIN arrivals other USING (batch_txn_sk)
    WHERE a.batch_config_dtl_sk <> other.batch_config_dtl_sk
    GROUP BY ALL
)
SELECT batch_config_dtl_sk, batch_config_sk, count(*) AS batches,
       count(*) FILTER (behind_all_others > 0) AS times_last,
       sum(greatest(behind_all_others, 0)) / 3600e6 AS hold_up_hours
FROM compared
GROUP BY ALL
