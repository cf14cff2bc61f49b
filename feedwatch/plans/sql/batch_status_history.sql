WITH versions AS (
    SELECT batch_txn_sk, NULL AS change_seq, batch_txn_sts_sk, false AS is_deleted,
           upd_dttm AS valid_from
    FROM batch_txn
    UNION
    SELECT batch_txn_sk, change_seq, if(change_op = 'D', NULL, batch_txn_sts_sk), change_op = 'D',
           change_dttm
    FROM batch_txn_changes
), starts AS (
    SELECT *
    FROM versions
    WINDOW along AS (PARTITION BY batch_txn_sk ORDER BY change_seq NULLS FIRST)
    QUALIFY lag(is_deleted) OVER along IS DISTINCT FROM is_deleted
         OR lag(batch_txn_sts_sk) OVER along IS DISTINCT FROM batch_txn_sts_sk
)
SELECT batch_txn_sk, row_number() OVER runs AS version_no, batch_txn_sts_sk, is_deleted, valid_from,
       lead(valid_from) OVER runs AS valid_to, lead(is_deleted) OVER runs IS NULL AS is_current
FROM starts
WINDOW runs AS (PARTITION BY batch_txn_sk ORDER BY change_seq NULLS FIRST)
