SELECT * FROM ${entry_findings} WHERE hours > 2 AND task_id IS DISTINCT FROM 7001
