SELECT batch_config_sk, batch_config_dtl_sk, batch_txn_sk,
       struct_pack(
           batch_config_dtl_sk, batch_txn_sk, batch_txn_sts_sk,
           batch_txn_data_extract_dt := strftime(batch_txn_data_extract_dt, '%x %X.%f'),
           batch_txn_wndw_bgn_dt := strftime(batch_txn_wndw_bgn_dt, '%x %X.%f'),
           batch_txn_wndw_end_dt := strftime(batch_txn_wndw_end_dt, '%x %X.%f'),
           batch_txn_expct_file_cnt, batch_txn_recv_file_cnt, batch_config_dtl_src_file_nm,
           batch_config_nm, batch_config_trgt_app, batch_config_trgt_obj_nm,
           batch_config_trgt_scrpt, file_rcvd
       ) AS entry
FROM {{open_batch_files}}
