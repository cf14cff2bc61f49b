SELECT batch_config_sk, batch_config_nm, batch_config_trgt_app, extract_text, sla_text, message
FROM {{delayed_alert_details}}
