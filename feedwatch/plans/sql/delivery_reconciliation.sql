SELECT event_id, queue_name, coalesce(a.attempts, 0) AS attempts,
       coalesce(a.accepted, 0) AS accepted, delivered_at, last_status,
       CASE WHEN e.event_id IS NULL THEN 'unknown_event'
            WHEN a.event_id IS NULL THEN 'never_tried'
            WHEN a.accepted = 0 THEN 'failed'
            WHEN a.accepted = 1 THEN 'delivered'
            ELSE 'delivered_repeatedly' END AS delivery_state
FROM (SELECT DISTINCT * FROM outbox_messages) e
FULL JOIN {{attempts_per_event}} a USING (event_id)
