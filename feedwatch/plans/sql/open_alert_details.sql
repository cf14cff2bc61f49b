SELECT s.*, batch_config_nm, batch_config_trgt_app, batch_config_trgt_scrpt,
       coalesce(replace(strftime(extract_dt, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None')
           AS extract_text,
       printf('Feed %d has an open batch missing %d file(s): %s (extract date %s). '
              || 'Workflow %s on %s has not started.',
              batch_config_sk, missing_count, missing_files, extract_text,
              coalesce(batch_config_trgt_scrpt, 'None'), coalesce(batch_config_trgt_app, 'None'))
           AS message
FROM {{stream_open_alerts}} s
LEFT JOIN batch_config f USING (batch_config_sk)
