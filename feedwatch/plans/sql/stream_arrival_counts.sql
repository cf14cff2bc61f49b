SELECT tenant_cd, date_trunc('hour', r.crt_dttm) AS hour_start, count(*) AS receipts,
       count(*) FILTER (batch_txn_dtl_excp_rsn_sk <> 100099) AS exceptions
FROM (SELECT DISTINCT * FROM batch_txn_dtl) r
LEFT JOIN batch_config USING (batch_config_sk)
WHERE r.crt_dttm IS NOT NULL
GROUP BY ALL
