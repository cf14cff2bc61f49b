SELECT message_id, document ->> '$.extracttimestamp' AS extract_text FROM {{parsed_messages}}
