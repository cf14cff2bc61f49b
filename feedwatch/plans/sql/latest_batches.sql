SELECT batch_config_sk, batch_txn_sk, batch_txn_data_extract_dt, sla FROM {{latest_batch_rows}}
