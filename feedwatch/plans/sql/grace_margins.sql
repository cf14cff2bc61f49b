SELECT batch_config_sk, sla, TIMESTAMP '2024-06-01' - INTERVAL 65 DAY AS cutoff,
       (epoch_us(sla) - epoch_us(cutoff)) / 86400e6 AS days_left
FROM {{monitored_latest_batches}}
