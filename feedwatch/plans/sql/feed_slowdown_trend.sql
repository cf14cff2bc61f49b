SELECT batch_config_sk, count(*) AS batches, avg(hours) AS mean_hours,
       regr_slope(hours, (epoch_us(crt_dttm) - epoch_us(TIMESTAMP '2024-01-01')) / 86400e6)
           AS slope_hours_per_day
FROM (SELECT *, (epoch_us(upd_dttm) - epoch_us(crt_dttm)) / 3600e6 AS hours FROM batch_txn)
WHERE batch_txn_sts_sk = 100012 AND batch_config_sk IS NOT NULL AND hours >= 0
GROUP BY batch_config_sk
HAVING count(*) >= 5 AND count(DISTINCT crt_dttm) >= 2
