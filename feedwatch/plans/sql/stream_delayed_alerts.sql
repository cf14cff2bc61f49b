SELECT * EXCLUDE (batch_config_nm), sla + INTERVAL 65 DAY AS alert_at
FROM {{monitored_latest_batches}}
WHERE sla < TIMESTAMP '2024-03-28'
