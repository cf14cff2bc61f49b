SELECT alert_kind, batch_config_sk, uuid AS event_id, 'control-events' AS queue_name,
       eventMinor AS event_minor, entity, extractStartTimeStamp AS extract_text,
       eventMessage AS message, body
FROM {{control_events}} e
JOIN {{event_bodies}} b USING (alert_kind, batch_config_sk)
