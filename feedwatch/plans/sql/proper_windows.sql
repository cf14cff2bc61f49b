SELECT batch_txn_sk, batch_config_sk, batch_txn_wndw_bgn_dt AS begins, batch_txn_wndw_end_dt AS ends
FROM batch_txn
WHERE batch_config_sk IS NOT NULL AND ends > begins
