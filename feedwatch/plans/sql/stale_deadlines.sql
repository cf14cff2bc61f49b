SELECT * FROM {{batch_deadlines}} WHERE sla < TIMESTAMP '2024-03-28'
