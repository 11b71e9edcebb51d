SELECT rollup_task_id, rollup_task_name, log_month,
       count(DISTINCT task_id) FILTER (task_join_status = 'Task matched') AS task_count, count(*) AS time_entry_count,
       coalesce(sum(hours), 0) AS logged_hours, coalesce(sum(billable_amount), 0) AS billable_revenue
FROM ${timelog_detail} GROUP BY ALL
