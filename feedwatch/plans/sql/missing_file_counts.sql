SELECT batch_config_sk, missing_count FROM {{open_alert_details}}
