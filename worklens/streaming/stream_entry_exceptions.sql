SELECT 'long_entry' AS rule, timelog_id, user_id, project_id, log_date, minutes FROM timelogs
WHERE hours > 2 AND task_id IS DISTINCT FROM 7001
UNION SELECT 'billable_internal', timelog_id, user_id, project_id, log_date, minutes FROM ${exception_billable_internal_time}
UNION SELECT 'no_task', timelog_id, user_id, project_id, log_date, minutes FROM timelogs
WHERE task_id IS NULL AND log_date >= DATE '2026-07-01'
