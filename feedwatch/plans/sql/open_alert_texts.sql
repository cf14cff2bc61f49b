SELECT batch_config_sk, message FROM {{open_alert_details}}
