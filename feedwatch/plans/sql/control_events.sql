SELECT alert_kind, batch_config_sk,
       md5(printf('["%s","%d",null,"2024-06-01 00:00:00"]', alert_kind, batch_config_sk))
           ::UUID::VARCHAR AS uuid,
       message AS eventMessage, 'BATCHING' AS eventMajor, batch_config_nm AS eventMinor,
       'Y' AS exceptionFlag, 'Business Exception' AS exceptionType, message AS exceptionName,
       'Target Trigger' AS exceptionArgument, batch_config_trgt_app AS entity, 'None' AS version,
       '{}' AS subEntity, 'None' AS retryCount, extract_text AS extractStartTimeStamp,
       '2024-06-01 00:00:00' AS eventTimeStamp, 'None' AS extractEndTimeStamp, 'None' AS btch_dtl
FROM {{alert_details}}
