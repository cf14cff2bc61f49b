SELECT batch_config_sk, batch_config_dtl_sk, batch_config_dtl_src_file_nm,
       max(batch_txn_data_extract_dt) AS batch_txn_data_extract_dt,
       count(batch_txn_sk) > 0 AS file_rcvd
FROM {{receipt_matches_with_batch}} m
JOIN batch_config_dtl e USING (batch_config_sk, batch_config_dtl_sk)
GROUP BY ALL
