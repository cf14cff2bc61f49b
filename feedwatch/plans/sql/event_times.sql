SELECT alert_kind, batch_config_sk, extractStartTimeStamp, eventTimeStamp FROM {{control_events}}
