WITH recipients AS (
    SELECT DISTINCT batch_config_sk, lower(trim(entry, ' ')) AS recipient
    FROM batch_config,
         unnest(regexp_split_to_array(batch_config_alert_email_list, '[,;]')) AS e(entry)
)
SELECT recipient, count(DISTINCT batch_config_sk) AS feeds,
       count(*) FILTER (alert_kind = 'open') AS open_alerts,
       count(*) FILTER (alert_kind = 'delayed') AS delayed_alerts, min(sla) AS oldest_sla
FROM recipients JOIN {{all_alerts}} a USING (batch_config_sk)
WHERE recipient <> ''
GROUP BY recipient
