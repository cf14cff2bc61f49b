SELECT alert_kind, batch_config_sk, uuid AS event_id FROM {{control_events}}
