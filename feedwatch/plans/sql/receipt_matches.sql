SELECT batch_config_sk, batch_config_dtl_sk, batch_txn_dtl_sk, batch_txn_sk
FROM {{awaited_files}} a
LEFT JOIN {{open_receipts}} r USING (batch_config_sk, batch_config_dtl_sk)
