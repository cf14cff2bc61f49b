SELECT midnight::DATE AS backlog_day, tenant_cd, count(*) AS pending,
       count(*) FILTER (batch_txn_wndw_end_dt < midnight) AS overdue
FROM generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-06-01', INTERVAL 1 DAY) AS d(midnight)
JOIN batch_txn b ON b.crt_dttm <= midnight
LEFT JOIN batch_config USING (batch_config_sk)
WHERE batch_txn_sts_sk = 100011 OR batch_txn_sts_sk IN (100012, 100013) AND b.upd_dttm > midnight
GROUP BY ALL
