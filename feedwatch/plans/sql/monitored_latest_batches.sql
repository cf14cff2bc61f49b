SELECT batch_config_sk, batch_config_nm, batch_txn_sk, batch_txn_data_extract_dt, sla
FROM {{monitored_feeds}} f
JOIN {{latest_batches}} b USING (batch_config_sk)
