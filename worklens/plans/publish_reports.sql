-- Any valid lookup gives the reports the same numbers of rows, so they are counted over the stored one.
WITH loaded AS (
    SELECT count(*) AS n FROM ${valid_lookup_rows} WHERE file_name = (SELECT max(file_name) FROM reference_files)
)
SELECT 'activity_groups' AS object_name, if(n > 0, 'ok', 'failed') AS status,
       if(n > 0, n, (SELECT count(*) FROM activity_groups)) AS row_count FROM loaded
UNION ALL SELECT 'exception_missing_activity_with_time', 'ok', count(*) FROM ${exception_missing_activity_with_time}
UNION ALL SELECT 'exception_missing_activity_no_time', 'ok', count(*) FROM ${exception_missing_activity_no_time}
UNION ALL SELECT 'exception_missing_estimate', 'ok', count(*) FROM ${exception_missing_estimate}
UNION ALL SELECT 'exception_billable_internal_time', 'ok', count(*) FROM ${exception_billable_internal_time}
UNION ALL SELECT 'exception_long_time_entries', 'ok', count(*) FROM ${exception_long_time_entries}
UNION ALL SELECT 'exception_recurring_compliance', 'ok', count(*) FROM ${exception_recurring_compliance}
UNION ALL SELECT 'exception_time_without_task', 'ok', count(*) FROM ${exception_time_without_task}
UNION ALL SELECT 'user_minimum_targets', 'ok', count(*) FROM ${user_minimum_targets}
UNION ALL SELECT 'user_daily_billable_hours', 'ok', count(*) FROM ${user_daily_billable_hours}
UNION ALL SELECT 'user_weekly_billable_hours', 'ok', count(*) FROM ${user_weekly_billable_hours}
UNION ALL SELECT 'timelog_detail', 'ok', count(*) FROM ${timelog_detail}
UNION ALL SELECT 'task_review', 'ok', count(*) FROM ${task_review}
UNION ALL SELECT 'project_detail', 'ok', count(*) FROM ${project_detail}
UNION ALL SELECT 'client_month', 'ok', count(*) FROM ${client_month}
UNION ALL SELECT 'client_activity_analysis', 'ok', count(*) FROM ${client_activity_analysis}
UNION ALL SELECT 'user_daily_time_split', 'ok', count(*) FROM ${user_daily_time_split}
UNION ALL SELECT 'data_freshness', 'ok', count(*) FROM ${data_freshness}
