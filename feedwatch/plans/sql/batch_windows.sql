SELECT batch_txn_sk, batch_config_sk, batch_txn_data_extract_dt AS extract_dt,
       batch_txn_wndw_end_dt AS window_end, batch_txn_max_wait_hours AS wait_hours
FROM batch_txn
