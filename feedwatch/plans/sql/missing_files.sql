SELECT batch_config_sk, batch_config_dtl_sk, batch_config_dtl_src_file_nm
FROM {{unreceived_checklist}}
