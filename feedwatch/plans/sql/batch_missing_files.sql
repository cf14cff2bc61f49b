SELECT batch_txn_sk, batch_config_dtl_sk, batch_config_sk, file_name,
       EXISTS (SELECT 1 FROM {{open_receipts}} r
               WHERE r.batch_config_sk = p.batch_config_sk
                 AND r.batch_config_dtl_sk = p.batch_config_dtl_sk
                 AND r.batch_txn_sk <> p.batch_txn_sk) AS in_other_open_batch,
       (SELECT max(r.crt_dttm) FROM batch_txn_dtl r
        WHERE r.batch_config_sk = p.batch_config_sk
          AND r.batch_config_dtl_sk = p.batch_config_dtl_sk) AS last_received
FROM {{batch_file_pairs}} p
WHERE batch_txn_sts_sk = 100011 AND NOT is_received
