SELECT *,
       batch_txn_wndw_end_dt + to_seconds((batch_txn_max_wait_hours * 3600)::BIGINT) AS sla
FROM batch_txn
