SELECT a.*, f.batch_config_nm, f.batch_config_trgt_app, f.batch_config_trgt_obj_nm,
       f.batch_config_trgt_scrpt
FROM {{awaited_files}} a
LEFT JOIN batch_config f USING (batch_config_sk)
