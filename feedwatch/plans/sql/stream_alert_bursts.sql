WITH marked AS (
    SELECT *, crt_dttm - lag(crt_dttm) OVER (PARTITION BY batch_config_sk ORDER BY crt_dttm)
                  > INTERVAL 30 MINUTE AS follows_silence
    FROM (SELECT DISTINCT event_id, batch_config_sk, crt_dttm FROM outbox_messages)
    WHERE batch_config_sk IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_silence)
                  OVER (PARTITION BY batch_config_sk ORDER BY crt_dttm) AS burst
    FROM marked
)
SELECT batch_config_sk, min(crt_dttm) AS first_at, max(crt_dttm) AS last_at, count(*) AS events
FROM numbered
GROUP BY batch_config_sk, burst
