WITH clocks AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-06-01', TIMESTAMP '2024-06-22', INTERVAL 7 DAY))
               AS clock
), raised AS (
    SELECT DISTINCT clock, 'open' AS alert_kind, batch_config_sk FROM clocks, {{awaited_files}}
    UNION ALL
    SELECT clock, 'delayed', batch_config_sk
    FROM clocks JOIN {{monitored_latest_batches}} ON sla < clock - INTERVAL 65 DAY
)
SELECT *, min(clock) OVER so_far AS first_raised, count(*) OVER so_far AS times_raised
FROM raised
WINDOW so_far AS (PARTITION BY alert_kind, batch_config_sk ORDER BY clock)
