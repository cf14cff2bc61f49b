SELECT m.batch_config_sk, m.batch_config_dtl_sk, batch_txn_sk, batch_txn_sts_sk,
       batch_txn_data_extract_dt, batch_txn_wndw_bgn_dt, batch_txn_wndw_end_dt,
       batch_txn_expct_file_cnt, batch_txn_recv_file_cnt
FROM {{receipt_matches}} m
LEFT JOIN batch_txn b USING (batch_txn_sk)
