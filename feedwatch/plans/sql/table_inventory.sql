SELECT table_name, count(row_sk) AS row_count, min(row_sk) AS first_key, max(row_sk) AS last_key,
       max(crt_dttm) AS last_created
FROM unnest(['batch_config', 'batch_config_dtl', 'batch_txn', 'batch_txn_dtl']) AS t(table_name)
LEFT JOIN {{metadata_rows}} r USING (table_name)
GROUP BY table_name
