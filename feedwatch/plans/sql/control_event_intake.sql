WITH parsed AS (
    SELECT DISTINCT event_id, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM outbox_messages
), sound AS (
    SELECT *, try_strptime(document ->> 'eventTimeStamp', '%Y-%m-%d %H:%M:%S') AS event_time
    FROM parsed
    WHERE list_sort(json_keys(document)) = list_sort([
              'uuid', 'eventMessage', 'eventMajor', 'eventMinor', 'exceptionFlag', 'exceptionType',
              'exceptionName', 'exceptionArgument', 'entity', 'version', 'subEntity', 'retryCount',
              'extractStartTimeStamp', 'eventTimeStamp', 'extractEndTimeStamp', 'btch_dtl'])
      AND json_type(document, '$.subEntity') = 'OBJECT'
      AND len([kind FOR kind IN json_type(document, '$.*') IF kind IN ('VARCHAR', 'NULL')]) = 15
      AND strftime(event_time, '%Y-%m-%d %H:%M:%S') = (document ->> 'eventTimeStamp')
)
SELECT event_id, s.event_id IS NOT NULL AS accepted,
       nullif(s.document ->> 'eventMinor', 'None') AS event_minor,
       nullif(s.document ->> 'entity', 'None') AS entity,
       nullif(s.document ->> 'exceptionType', 'None') AS exception_type,
       nullif(s.document ->> 'eventMessage', 'None') AS event_message, event_time
FROM parsed
LEFT JOIN sound s USING (event_id)
