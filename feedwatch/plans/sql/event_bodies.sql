SELECT alert_kind, batch_config_sk,
       to_json(struct_pack(
           uuid, eventMessage, eventMajor, eventMinor, exceptionFlag, exceptionType, exceptionName,
           exceptionArgument, entity, version, subEntity := subEntity::JSON, retryCount,
           extractStartTimeStamp, eventTimeStamp, extractEndTimeStamp, btch_dtl))::VARCHAR AS body
FROM {{control_events}}
