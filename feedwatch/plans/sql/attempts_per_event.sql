SELECT event_id, count(*) AS attempts, count(*) FILTER (http_status = 200) AS accepted,
       min(sent_dttm) FILTER (http_status = 200) AS delivered_at,
       last(http_status ORDER BY sent_dttm, attempt_id) AS last_status
FROM (SELECT DISTINCT * FROM send_attempts)
GROUP BY event_id
