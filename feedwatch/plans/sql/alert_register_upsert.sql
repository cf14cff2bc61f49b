WITH merged AS {{merge_batch_changes}}, sweeps AS (
    SELECT TIMESTAMP '2024-06-01' AS clock, alert_kind, batch_config_sk, missing_count
    FROM {{all_alerts}}
    UNION ALL
    SELECT TIMESTAMP '2024-06-05', *
    FROM (
        WITH batch_txn AS (SELECT * FROM merged)
        SELECT 'open', batch_config_sk, missing_count FROM {{missing_file_counts}}
        UNION ALL
        SELECT 'delayed', batch_config_sk, NULL FROM {{monitored_latest_batches}}
        WHERE sla < TIMESTAMP '2024-06-05' - INTERVAL 65 DAY
    )
)
SELECT alert_kind, batch_config_sk,
       CASE WHEN count(*) = 2 THEN 'continuing'
            WHEN min(clock) = TIMESTAMP '2024-06-01' THEN 'resolved'
            ELSE 'new' END AS alert_state,
       min(clock) AS first_seen, max(clock) AS last_seen,
       arg_max(missing_count, clock) AS missing_count
FROM sweeps
GROUP BY alert_kind, batch_config_sk
