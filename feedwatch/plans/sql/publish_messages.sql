SELECT DISTINCT event_id, r.queue_name, address, fifo, coalesce(reason, 'sent') AS outcome,
       CASE WHEN reason IS NULL THEN 200 END AS http_status,
       CASE WHEN reason IS NULL THEN strlen(body) END AS sent_bytes
FROM {{route_messages}} r
JOIN outbox_messages USING (event_id)
