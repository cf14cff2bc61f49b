SELECT * FROM {{publish_messages}}
