WITH days AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-06-01', INTERVAL 1 DAY)) t
), batches AS (
    SELECT t, b.*, batch_txn_sts_sk = 100011
                   OR (batch_txn_sts_sk IN (100012, 100013) AND upd_dttm > t) AS is_open
    FROM days JOIN {{batches_with_deadline}} b ON coalesce(crt_dttm, t) <= t
), received AS (
    SELECT DISTINCT t, r.batch_config_sk, batch_config_dtl_sk, true AS is_received
    FROM batch_txn_dtl r JOIN batches USING (batch_txn_sk)
    WHERE is_open AND coalesce(r.crt_dttm, t) <= t
)
SELECT t::DATE AS sweep_day, 'open' AS alert_kind, batch_config_sk,
       count(*) - count(is_received) AS missing_count, NULL::TIMESTAMP AS sla
FROM (SELECT DISTINCT t, batch_config_sk FROM batches WHERE is_open)
JOIN batch_config_dtl USING (batch_config_sk)
LEFT JOIN received USING (t, batch_config_sk, batch_config_dtl_sk)
WHERE coalesce(crt_dttm, t) <= t
GROUP BY t, batch_config_sk
UNION ALL
SELECT t::DATE, 'delayed', batch_config_sk, NULL, sla
FROM (FROM batches QUALIFY batch_txn_sk = max(batch_txn_sk) OVER (PARTITION BY t, batch_config_sk))
SEMI JOIN {{monitored_feeds}} f USING (batch_config_sk)
WHERE sla < t - INTERVAL 65 DAY
