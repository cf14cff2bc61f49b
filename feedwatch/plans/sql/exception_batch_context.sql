SELECT message_id, m.batch_config_sk, exception_type, batch_txn_sk, batch_txn_sts_sk,
       sent_dttm > sla AS past_deadline
FROM inbound_messages m
LEFT JOIN {{batches_with_deadline}} b
       ON b.batch_config_sk = m.batch_config_sk AND b.crt_dttm <= m.sent_dttm
WHERE target_cd = 'CTRL'
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY crt_dttm DESC, batch_txn_sk DESC) = 1
