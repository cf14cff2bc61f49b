WITH due AS (
    SELECT tenant_cd, date_trunc('month', sla)::DATE AS due_month,
           batch_txn_sts_sk = 100012 AND b.upd_dttm <= sla AS is_on_time
    FROM {{batches_with_deadline}} b
    LEFT JOIN batch_config USING (batch_config_sk)
    WHERE sla < TIMESTAMP '2024-06-01'
)
SELECT CASE grouping(tenant_cd, due_month)
            WHEN 0 THEN 'tenant_month' WHEN 1 THEN 'tenant' ELSE 'total' END AS grain,
       tenant_cd, due_month, count(*) AS due_batches,
       count(*) FILTER (is_on_time) AS on_time_batches,
       on_time_batches / due_batches AS on_time_share
FROM due
GROUP BY ROLLUP (tenant_cd, due_month)
HAVING count(*) > 0
