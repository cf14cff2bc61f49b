WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_txn_sk, batch_config_dtl_sk
                                 ORDER BY crt_dttm NULLS LAST, batch_txn_dtl_sk) AS place
    FROM (SELECT DISTINCT * FROM batch_txn_dtl)
    WHERE batch_config_dtl_sk IS NOT NULL AND batch_txn_sk IN (SELECT batch_txn_sk FROM batch_txn)
)
SELECT batch_txn_sk, batch_config_dtl_sk, count(*) AS receipts,
       min(batch_txn_dtl_sk) FILTER (place = 1) AS first_receipt_sk,
       min(crt_dttm) AS first_arrival, max(crt_dttm) AS last_arrival,
       count(*) FILTER (place > 1 AND batch_txn_dtl_excp_rsn_sk IS DISTINCT FROM 100017) AS unmarked
FROM ordered
GROUP BY ALL
HAVING count(*) > 1
