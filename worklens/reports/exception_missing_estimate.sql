SELECT p.project_id, p.project_name, p.category_name, p.client_name, p.proj_owner, t.tasklist_id, t.tasklist_name,
       t.task_id, t.task_name, t.status, t.estimate_minutes, t.parent_task_id IS NOT NULL AS has_parent_task,
       t.assignee_names, t.has_time_logged, t.due_date, t.start_date, t.created_at, t.updated_at, t.synced_at
FROM ${task_facts} t JOIN ${owned_projects} p USING (project_id)
WHERE (t.estimate_minutes <> 0) IS NOT TRUE
  AND p.category_name IN ('Books Maintenance', 'Monthly Close', 'Non-Monthly', 'Payroll')
  AND (p.category_name = 'Non-Monthly'
       AND t.tasklist_name IN ('Client Management', 'Client Management v2', 'HR Advisory')) IS NOT TRUE
