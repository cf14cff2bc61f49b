WITH due AS (
    SELECT batch_config_sk, (batch_config_freq_hour * 3600)::BIGINT AS period,
           (SELECT max(batch_txn_wndw_end_dt) FROM batch_txn b
            WHERE b.batch_config_sk = f.batch_config_sk) AS last_window_end,
           (coalesce(batch_config_sla_hour, 0) * 3600)::BIGINT AS allowance
    FROM {{monitored_feeds}} f
    WHERE batch_config_freq_hour > 0
)
SELECT batch_config_sk, last_window_end,
       last_window_end + to_seconds(period + allowance) AS next_due,
       1 + (epoch_us(TIMESTAMP '2024-06-01') - epoch_us(next_due)) // (period * 1000000)
           AS cycles_behind
FROM due
WHERE next_due < TIMESTAMP '2024-06-01'
