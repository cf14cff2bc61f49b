SELECT batch_txn_sk,
       coalesce(replace(strftime(sla, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None') AS sla_text
FROM {{batches_with_deadline}}
