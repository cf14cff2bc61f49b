SELECT batch_config_sk, extract_dt, batch_config_nm, batch_config_trgt_app, batch_config_trgt_scrpt
FROM {{open_alert_details}}
