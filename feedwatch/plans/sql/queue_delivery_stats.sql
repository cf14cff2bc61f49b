WITH days AS (
    SELECT queue_name, crt_dttm::DATE AS event_day, count(*) AS events,
           count(delivered_at) AS delivered,
           coalesce(sum(attempts - accepted), 0)::BIGINT AS failed_attempts,
           list_sort(list((epoch_us(delivered_at) - epoch_us(crt_dttm)) / 1e6), 'ASC', 'NULLS LAST')
               AS latencies
    FROM (SELECT DISTINCT * FROM outbox_messages) e
    LEFT JOIN {{attempts_per_event}} a USING (event_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (latencies), latencies[(delivered + 1) // 2] AS median_seconds,
       latencies[(19 * delivered + 19) // 20] AS p95_seconds
FROM days
