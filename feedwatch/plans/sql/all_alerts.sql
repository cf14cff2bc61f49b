SELECT alert_kind, batch_config_sk, missing_count, sla, message FROM {{alert_details}}
