-- Every time entry as the entry-level exception reports show it.
SELECT p.project_id, p.project_name, p.category_name, p.client_name, p.proj_owner, t.tasklist_id, t.tasklist_name,
       l.task_id, t.name AS task_name, l.timelog_id, l.user_id, u.full_name AS user_name, u.email AS user_email,
       l.log_date, l.hours, l.minutes, l.is_billable, l.description, l.synced_at
FROM timelogs l
LEFT JOIN ${owned_projects} p ON p.project_id = l.project_id
LEFT JOIN tasks t ON t.task_id = l.task_id
LEFT JOIN people u ON u.user_id = l.user_id
