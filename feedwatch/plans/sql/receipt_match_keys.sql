SELECT batch_config_sk, batch_config_dtl_sk,
       coalesce(batch_txn_dtl_sk, 999999) AS batch_txn_dtl_sk,
       coalesce(batch_txn_sk, 999999) AS batch_txn_sk
FROM {{receipt_matches}}
