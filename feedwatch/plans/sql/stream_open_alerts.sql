SELECT batch_config_sk,
       count(*) FILTER (NOT file_rcvd) AS missing_count,
       concat('[',
              string_agg(coalesce('''' || batch_config_dtl_src_file_nm || '''', 'None'), ', '
                         ORDER BY batch_config_dtl_sk) FILTER (NOT file_rcvd),
              ']') AS missing_files,
       max(batch_txn_data_extract_dt) AS extract_dt
FROM {{checklist}}
GROUP BY ALL
