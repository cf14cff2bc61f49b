SELECT tenant_cd, grace_days, count(*) AS monitored_feeds,
       count(*) FILTER (sla < TIMESTAMP '2024-06-01' - to_days(grace_days)) AS delayed_feeds
FROM (SELECT *, unnest([0, 1, 7, 30, 65, 90]) AS grace_days FROM {{monitored_feeds}}) f
LEFT JOIN {{latest_batches}} b USING (batch_config_sk)
GROUP BY ALL
