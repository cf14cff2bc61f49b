SELECT 'open' AS alert_kind, * FROM {{open_alert_details}}
UNION ALL BY NAME
SELECT 'delayed' AS alert_kind, * FROM {{delayed_alert_details}}
