WITH waiting AS (
    SELECT r.*, coalesce(attempts, 0) AS prior_attempts,
           reason IS NULL AND prior_attempts < 10 AS is_resent
    FROM {{route_messages}} r
    LEFT JOIN {{attempts_per_event}} a USING (event_id)
    WHERE delivered_at IS NULL
)
SELECT event_id, queue_name, prior_attempts, if(is_resent, 'resent', 'dead_letter') AS outcome,
       if(is_resent, address, NULL) AS address, if(is_resent, 200, NULL) AS http_status
FROM waiting
