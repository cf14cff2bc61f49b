SELECT f.batch_config_sk, tenant_cd, l.batch_txn_sk AS latest_batch_sk,
       l.batch_txn_sts_sk AS latest_status_sk, l.sla AS latest_deadline,
       (SELECT count(*) FROM {{open_batches}} b WHERE b.batch_config_sk = f.batch_config_sk)
           AS open_batches,
       coalesce(a.missing_count, 0) AS missing_count,
       (SELECT max(r.crt_dttm) FROM batch_txn_dtl r WHERE r.batch_config_sk = f.batch_config_sk)
           AS last_arrival,
       a.missing_count IS NOT NULL AS open_alert,
       f.batch_config_sk IN (SELECT batch_config_sk FROM {{delayed_batches}}) AS delayed_alert
FROM batch_config f
LEFT JOIN {{latest_batch_rows}} l USING (batch_config_sk)
LEFT JOIN {{missing_file_counts}} a USING (batch_config_sk)
