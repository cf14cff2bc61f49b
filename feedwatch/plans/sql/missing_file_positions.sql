SELECT batch_config_sk,
       (row_number() OVER (PARTITION BY batch_config_sk ORDER BY batch_config_dtl_sk) - 1)::INTEGER
           AS position,
       batch_config_dtl_src_file_nm AS file_name
FROM {{missing_files}}
