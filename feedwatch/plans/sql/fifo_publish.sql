SELECT event_id, queue_name, group_id, dedup_id,
       row_number() OVER (PARTITION BY queue_name, group_id ORDER BY crt_dttm, event_id)
           AS send_order
FROM {{route_messages}} r
JOIN (SELECT DISTINCT event_id, crt_dttm FROM outbox_messages) e USING (event_id)
WHERE fifo AND reason IS NULL
