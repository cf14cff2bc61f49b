SELECT DISTINCT event_id, queue_name, address, fifo,
       CASE WHEN fifo THEN coalesce(batch_config_sk::VARCHAR, 'None') END AS group_id,
       CASE WHEN fifo THEN event_id END AS dedup_id,
       CASE WHEN address IS NULL THEN 'unknown_queue' WHEN body IS NULL THEN 'no_body' END AS reason
FROM outbox_messages
LEFT JOIN queue_routes USING (queue_name)
