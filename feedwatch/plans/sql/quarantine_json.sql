WITH notices AS {{parsed_receipts}}, members AS (
    SELECT batch_txn_dtl_sk, json_path, json_type(document, json_path) AS kind,
           if(kind = 'VARCHAR', document ->> json_path, NULL) AS string,
           if(kind IN ('UBIGINT', 'BIGINT', 'DOUBLE'), (document ->> json_path)::DOUBLE, NULL)
               AS number
    FROM notices, unnest(['$.extracttimestamp', '$.filename', '$.rowcount']) AS paths(json_path)
    WHERE json_type(document) = 'OBJECT'
)
SELECT batch_txn_dtl_sk, '$' AS json_path, if(document IS NULL, 'malformed', 'type') AS keyword
FROM notices WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT batch_txn_dtl_sk, json_path, 'required' FROM members
WHERE kind IS NULL AND json_path <> '$.rowcount'
UNION ALL
SELECT batch_txn_dtl_sk, json_path, 'type' FROM members
WHERE kind IS NOT NULL
  AND if(json_path = '$.rowcount', number % 1 IS DISTINCT FROM 0, string IS NULL)
UNION ALL
SELECT batch_txn_dtl_sk, json_path, 'pattern' FROM members
WHERE json_path = '$.extracttimestamp' AND NOT regexp_matches(string, 'T[0-9:]{8}[.][0-9]{1,6}Z')
UNION ALL
SELECT batch_txn_dtl_sk, json_path, 'minLength' FROM members
WHERE json_path = '$.filename' AND string = ''
UNION ALL
SELECT batch_txn_dtl_sk, json_path, 'minimum' FROM members
WHERE json_path = '$.rowcount' AND number < 0
