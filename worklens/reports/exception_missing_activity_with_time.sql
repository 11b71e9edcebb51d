SELECT p.project_id, p.project_name, p.category_name, p.client_name, p.proj_owner, t.tasklist_id, t.tasklist_name,
       t.task_id, t.task_name, t.status, t.assignee_names, t.due_date, t.start_date, t.created_at, t.updated_at, t.synced_at
FROM ${task_facts} t JOIN ${owned_projects} p USING (project_id)
WHERE t.activity IS NULL AND t.has_time_logged
  AND p.category_name IN ('Books Maintenance', 'Monthly Close', 'Non-Monthly', 'Payroll')
