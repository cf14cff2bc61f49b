WITH counts AS (
    SELECT tenant_cd, r.crt_dttm::DATE AS arrival_day, count(DISTINCT batch_txn_dtl_sk) AS n
    FROM batch_txn_dtl r JOIN batch_config USING (batch_config_sk)
    WHERE tenant_cd IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT tenant_cd, today::DATE AS arrival_day,
           coalesce(sum(n) FILTER (c.arrival_day = today::DATE), 0)::BIGINT AS receipts,
           sum(n) FILTER (today::DATE - c.arrival_day IN (7, 14, 21, 28)) / 4 AS usual
    FROM counts c, generate_series(DATE '2023-12-29', DATE '2024-05-31', INTERVAL 1 DAY) AS d(today)
    GROUP BY tenant_cd, today
)
SELECT * FROM compared WHERE receipts < usual / 2
