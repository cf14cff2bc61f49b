SELECT DISTINCT a.*, queue_name, batch_config_sk,
       event_id IN (SELECT event_id FROM send_attempts WHERE http_status = 200) AS recovered
FROM send_attempts a
LEFT JOIN outbox_messages USING (event_id)
WHERE http_status IS DISTINCT FROM 200
