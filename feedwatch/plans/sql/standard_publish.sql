SELECT event_id, queue_name, address, sent_bytes, http_status
FROM {{publish_messages}}
WHERE outcome = 'sent' AND NOT fifo
