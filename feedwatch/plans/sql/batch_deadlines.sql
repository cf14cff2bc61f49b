SELECT batch_txn_sk, batch_config_sk, sla FROM {{batches_with_deadline}}
