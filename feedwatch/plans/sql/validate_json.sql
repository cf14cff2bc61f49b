SELECT message_id, coalesce(
           json_type(document, '$.extracttimestamp') = 'VARCHAR'
           AND json_type(document, '$.filename') = 'VARCHAR'
           AND length(document ->> '$.filename') BETWEEN 1 AND 200
           AND (json_type(document, '$.rowcount') IS NULL
                OR json_type(document, '$.rowcount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND try_cast(document ->> '$.rowcount' AS DOUBLE) % 1 = 0
                   AND try_cast(document ->> '$.rowcount' AS DOUBLE) >= 0)
           AND (json_type(document, '$.source') IS NULL
                OR (document ->> '$.source.system') IN ('RAW', 'BRNZ', 'SLVR', 'GOLD'))
           AND (json_type(document, '$.tags') IS NULL
                OR json_type(document, '$.tags') = 'ARRAY'
                   AND list_has_all(['VARCHAR'], json_type(document, '$.tags[*]'))),
           false) AS is_valid
FROM {{parsed_messages}}
