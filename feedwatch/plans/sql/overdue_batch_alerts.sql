WITH summaries AS (
    SELECT batch_txn_sk, p.batch_config_sk, count(*) FILTER (NOT is_received) AS missing_count,
           concat('[',
                  string_agg(coalesce('''' || file_name || '''', 'None'), ', '
                             ORDER BY batch_config_dtl_sk) FILTER (NOT is_received),
                  ']') AS missing_files,
           batch_txn_data_extract_dt AS extract_dt
    FROM {{batch_file_pairs}} p
    JOIN {{open_batches}} b USING (batch_txn_sk)
    WHERE batch_txn_wndw_end_dt < TIMESTAMP '2024-06-01'
    GROUP BY ALL
)
SELECT s.*,
       printf('Feed %d has an open batch missing %d file(s): %s (extract date %s). '
              || 'Workflow %s on %s has not started.',
              batch_config_sk, missing_count, missing_files,
              coalesce(replace(strftime(extract_dt, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                       'None'),
              coalesce(batch_config_trgt_scrpt, 'None'), coalesce(batch_config_trgt_app, 'None'))
           AS message
FROM summaries s
LEFT JOIN batch_config USING (batch_config_sk)
