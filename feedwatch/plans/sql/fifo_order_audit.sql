WITH delivered AS (
    SELECT DISTINCT event_id, queue_name, batch_config_sk, crt_dttm, delivered_at
    FROM outbox_messages
    JOIN queue_routes USING (queue_name)
    JOIN {{attempts_per_event}} a USING (event_id)
    WHERE fifo
)
SELECT e.event_id, e.queue_name, e.batch_config_sk, e.delivered_at,
       min(younger.delivered_at) AS first_overtaken_at
FROM delivered e
JOIN delivered younger USING (queue_name, batch_config_sk)
WHERE younger.crt_dttm > e.crt_dttm AND younger.delivered_at < e.delivered_at
GROUP BY ALL
