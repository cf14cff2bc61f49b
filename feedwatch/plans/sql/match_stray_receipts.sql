WITH strays AS (
    SELECT DISTINCT batch_txn_dtl_sk, batch_config_sk, extract_ts
    FROM batch_txn_dtl
    JOIN {{parse_extract_ts}} p USING (batch_txn_dtl_sk)
    ANTI JOIN batch_txn USING (batch_txn_sk)
)
SELECT s.*, count(batch_txn_sk) AS candidates, max(batch_txn_sk) AS matched_batch_sk
FROM strays s
LEFT JOIN batch_txn b
       ON b.batch_config_sk = s.batch_config_sk
      AND batch_txn_wndw_bgn_dt <= extract_ts AND extract_ts < batch_txn_wndw_end_dt
GROUP BY ALL
