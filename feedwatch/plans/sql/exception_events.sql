SELECT message_id, md5(printf('["exception","%d"]', message_id))::UUID::VARCHAR AS uuid,
       event_msg AS eventMessage, 'BATCHING' AS eventMajor, batch_config_nm AS eventMinor,
       'Y' AS exceptionFlag, exception_type AS exceptionType, event_msg AS exceptionName,
       'Target Trigger' AS exceptionArgument, batch_config_trgt_obj_nm AS entity, 'None' AS version,
       '{}' AS subEntity, 'None' AS retryCount,
       coalesce(document ->> '$.extracttimestamp', 'None') AS extractStartTimeStamp,
       '2024-06-01 00:00:00' AS eventTimeStamp, 'None' AS extractEndTimeStamp, 'None' AS btch_dtl
FROM {{parsed_messages}} m
JOIN batch_config USING (batch_config_sk)
WHERE target_cd = 'CTRL'
