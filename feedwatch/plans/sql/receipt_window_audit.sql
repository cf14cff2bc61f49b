SELECT b.batch_config_sk, batch_txn_dtl_excp_rsn_sk,
       CASE WHEN extract_ts IS NULL OR batch_txn_wndw_bgn_dt IS NULL
                 OR batch_txn_wndw_end_dt IS NULL THEN 'unknown'
            WHEN batch_txn_wndw_end_dt <= batch_txn_wndw_bgn_dt THEN 'invalid_window'
            WHEN extract_ts < batch_txn_wndw_bgn_dt THEN 'before'
            WHEN extract_ts >= batch_txn_wndw_end_dt THEN 'after'
            ELSE 'inside' END AS placement,
       count(DISTINCT batch_txn_dtl_sk) AS receipts
FROM batch_txn_dtl
JOIN {{parse_extract_ts}} p USING (batch_txn_dtl_sk)
JOIN batch_txn b USING (batch_txn_sk)
GROUP BY ALL
