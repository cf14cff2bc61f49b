SELECT *,
       coalesce(replace(strftime(batch_txn_data_extract_dt, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                'None') AS extract_text,
       replace(strftime(sla, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS sla_text,
       printf('Feed %d last loaded extract %s; the next was due by %s. '
              || 'Workflow %s on %s has not started.',
              batch_config_sk, extract_text, sla_text,
              coalesce(batch_config_trgt_scrpt, 'None'), coalesce(batch_config_trgt_app, 'None'))
           AS message
FROM {{delayed_batches}}
