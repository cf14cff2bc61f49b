SELECT event_id, 'control-ordered.fifo' AS queue_name, batch_config_sk::VARCHAR AS group_id,
       event_id AS dedup_id,
       row_number() OVER (PARTITION BY batch_config_sk ORDER BY event_id) AS send_order
FROM {{event_ids}}
