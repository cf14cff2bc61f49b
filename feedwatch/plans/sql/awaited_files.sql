SELECT batch_config_sk, batch_config_dtl_sk, batch_config_dtl_src_file_nm
FROM batch_config_dtl
WHERE batch_config_sk IN (SELECT batch_config_sk FROM {{open_batches}})
