SELECT *
FROM {{control_events}}
UNPIVOT INCLUDE NULLS (value FOR member IN (COLUMNS(* EXCLUDE (alert_kind, batch_config_sk))))
