-- Every batch with every file of its feed, and when that file first arrived in it.
SELECT b.batch_txn_sk, b.batch_config_sk, b.batch_txn_sts_sk, e.batch_config_dtl_sk,
       e.batch_config_dtl_src_file_nm AS file_name,
       NOT coalesce(e.crt_dttm > b.crt_dttm, false) AS is_due,
       count(r.batch_txn_dtl_sk) > 0 AS is_received, min(r.crt_dttm) AS arrived
FROM batch_txn b
JOIN batch_config_dtl e ON e.batch_config_sk = b.batch_config_sk
LEFT JOIN batch_txn_dtl r
       ON r.batch_txn_sk = b.batch_txn_sk AND r.batch_config_sk = b.batch_config_sk
      AND r.batch_config_dtl_sk = e.batch_config_dtl_sk
GROUP BY ALL
