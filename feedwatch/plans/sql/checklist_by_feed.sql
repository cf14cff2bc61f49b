SELECT batch_config_sk,
       to_json(list(entry ORDER BY batch_config_dtl_sk, batch_txn_sk))::VARCHAR AS entries
FROM {{keyed_checklist_entries}}
GROUP BY ALL
