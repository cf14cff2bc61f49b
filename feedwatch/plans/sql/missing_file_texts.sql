SELECT batch_config_sk, missing_files FROM {{open_alert_details}}
