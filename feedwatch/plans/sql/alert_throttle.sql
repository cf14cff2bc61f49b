WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY queue_name, batch_config_sk) AS lane,
           row_number() OVER (PARTITION BY queue_name, batch_config_sk ORDER BY crt_dttm, event_id)
               AS place
    FROM (SELECT DISTINCT event_id, queue_name, batch_config_sk, crt_dttm FROM outbox_messages)
), walk AS (
    SELECT lane, place, event_id AS kept_id, crt_dttm AS kept_at FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.lane, n.place,
           if(n.crt_dttm >= kept_at + INTERVAL 60 MINUTE, n.event_id, kept_id),
           if(n.crt_dttm >= kept_at + INTERVAL 60 MINUTE, n.crt_dttm, kept_at)
    FROM walk JOIN numbered n ON n.lane = walk.lane AND n.place = walk.place + 1
)
SELECT event_id, queue_name, batch_config_sk, crt_dttm, count(*) - 1 AS suppressed
FROM walk JOIN numbered ON event_id = kept_id
GROUP BY ALL
