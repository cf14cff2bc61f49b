WITH judged AS (
    SELECT message_id,
           CASE WHEN f.batch_config_sk IS NULL THEN 'unknown_feed'
                WHEN json_type(document, '$.extracttimestamp') = 'VARCHAR' THEN 'published'
                ELSE 'invalid_body' END AS outcome
    FROM {{parsed_messages}} m
    LEFT JOIN batch_config f USING (batch_config_sk)
    WHERE target_cd = 'CTRL'
)
SELECT j.*, eventMinor AS event_minor, entity, exceptionType AS exception_type,
       eventMessage AS event_message, extractStartTimeStamp AS extract_text
FROM judged j
LEFT JOIN {{exception_events}} e ON e.message_id = j.message_id AND outcome = 'published'
