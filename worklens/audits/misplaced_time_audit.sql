WITH found AS (
    SELECT l.*, p.name AS project_name, p.client_name, unnest([
        CASE WHEN t.is_deleted THEN 'deleted_task' END,
        CASE WHEN t.project_id <> l.project_id THEN 'task_on_other_project' END,
        CASE WHEN l.log_date > (p.archived_at AT TIME ZONE 'UTC')::DATE THEN 'after_archive' END,
        CASE WHEN l.log_date > (p.completed_at AT TIME ZONE 'UTC')::DATE THEN 'after_completion' END
    ]) AS reason
    FROM timelogs l
    LEFT JOIN tasks t ON t.task_id = l.task_id
    LEFT JOIN (SELECT DISTINCT * FROM projects) p ON p.project_id = l.project_id
    WHERE l.minutes > 0
)
SELECT project_id, project_name, client_name, reason, count(*) AS entries, sum(minutes / 60) AS hours,
       coalesce(sum(minutes / 60 * billable_rate) FILTER (is_billable), 0) AS billable_revenue,
       max(log_date) AS last_log_date
FROM found WHERE reason IS NOT NULL GROUP BY ALL
