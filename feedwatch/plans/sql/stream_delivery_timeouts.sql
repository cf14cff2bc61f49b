SELECT DISTINCT event_id, queue_name, batch_config_sk, crt_dttm + INTERVAL 10 MINUTE AS timed_out_at
FROM outbox_messages e
WHERE NOT EXISTS (
    SELECT 1 FROM send_attempts a
    WHERE a.event_id = e.event_id AND http_status = 200
      AND sent_dttm BETWEEN crt_dttm - INTERVAL 10 MINUTE AND crt_dttm + INTERVAL 10 MINUTE)
