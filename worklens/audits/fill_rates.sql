WITH cells AS (
    SELECT 'projects' AS table_name, unnest(['project_id', 'name', 'status', 'web_link', 'created_at']) AS column_name,
           unnest([project_id::VARCHAR, name, status, web_link, created_at::VARCHAR]) AS cell FROM projects
    UNION ALL SELECT 'tasks', unnest(['task_id', 'project_id', 'name', 'status', 'web_link', 'created_at']),
           unnest([task_id::VARCHAR, project_id::VARCHAR, name, status, web_link, created_at::VARCHAR]) FROM tasks
    UNION ALL SELECT 'people', unnest(['user_id', 'full_name']), unnest([user_id::VARCHAR, full_name]) FROM people
    UNION ALL SELECT 'timelogs', unnest(['timelog_id', 'user_id', 'project_id', 'log_date', 'minutes']),
           unnest([timelog_id::VARCHAR, user_id::VARCHAR, project_id::VARCHAR, log_date::VARCHAR, minutes::VARCHAR])
           FROM timelogs
)
SELECT table_name, column_name, count(*) AS total_rows,
       count(*) FILTER (regexp_matches(cell, '[^\s\x0B\x85\pZ]')) AS populated_rows,
       ((20000 * populated_rows + total_rows) // (2 * total_rows)) / 10000 AS fill_rate, fill_rate < 1 AS underfilled
FROM cells GROUP BY table_name, column_name
