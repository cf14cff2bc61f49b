SELECT batch_config_sk, message FROM {{delayed_alert_details}}
