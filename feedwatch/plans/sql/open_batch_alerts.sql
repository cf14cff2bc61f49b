SELECT batch_config_sk, batch_config_nm, batch_config_trgt_app, missing_count, missing_files,
       extract_dt, message
FROM {{open_alert_details}}
