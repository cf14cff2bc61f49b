SELECT batch_config_sk, to_json(entry)::VARCHAR AS entry FROM {{keyed_checklist_entries}}
