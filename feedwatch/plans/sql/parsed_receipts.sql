SELECT *, CASE WHEN json_valid(batch_txn_json_dtl) THEN batch_txn_json_dtl::JSON END AS document
FROM (SELECT DISTINCT * FROM batch_txn_dtl)
