SELECT * FROM batch_txn WHERE batch_txn_sk NOT IN (SELECT batch_txn_sk FROM batch_txn_changes)
UNION ALL
SELECT DISTINCT * EXCLUDE (change_seq, change_op, change_dttm)
FROM batch_txn_changes
WHERE change_seq IN (SELECT max(change_seq) FROM batch_txn_changes GROUP BY batch_txn_sk)
  AND change_op <> 'D'
