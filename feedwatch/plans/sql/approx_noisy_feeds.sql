WITH counts AS (
    SELECT exception_type, batch_config_sk, count(DISTINCT message_id) AS estimated_messages
    FROM inbound_messages
    WHERE exception_type IS NOT NULL AND batch_config_sk IS NOT NULL
    GROUP BY ALL
)
SELECT exception_type, batch_config_sk,
       (sum(estimated_messages) OVER (PARTITION BY exception_type))::BIGINT AS type_messages,
       estimated_messages
FROM counts
QUALIFY estimated_messages * 100 >= type_messages
