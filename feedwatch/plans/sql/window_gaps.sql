WITH windows AS {{proper_windows}}, gaps AS (
    SELECT batch_config_sk, w.ends AS gap_start, min(other.begins) AS gap_end
    FROM windows w JOIN windows other USING (batch_config_sk)
    WHERE other.ends > w.ends
    GROUP BY ALL
)
SELECT g.*,
       CASE WHEN batch_config_freq_hour > 0
            THEN (epoch_us(gap_end) - epoch_us(gap_start))
                 // ((batch_config_freq_hour * 100)::BIGINT * 36000000) END AS missed_cycles
FROM gaps g
LEFT JOIN batch_config USING (batch_config_sk)
WHERE gap_end > gap_start
