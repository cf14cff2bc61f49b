SELECT batch_txn_dtl_sk,
       CASE WHEN json_type(document, '$.extracttimestamp') = 'VARCHAR'
            THEN document ->> '$.extracttimestamp' END AS extract_text,
       CASE WHEN regexp_full_match(extract_text,
                                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{1,6}Z')
            THEN try_cast(rtrim(extract_text, 'Z') AS TIMESTAMP) END AS extract_ts
FROM {{parsed_receipts}}
