SELECT p.project_id, p.project_name, p.category_name, p.client_name, p.proj_owner, t.tasklist_id, t.tasklist_name,
       t.task_id, t.task_name, t.status, t.sequence_id, t.parent_task_id, t.assignee_names, t.has_time_logged,
       t.due_date, t.start_date, t.created_at, t.updated_at, t.synced_at
FROM ${task_facts} t JOIN ${owned_projects} p USING (project_id)
WHERE t.parent_task_id IS NULL AND t.sequence_id IS NULL AND p.category_name = 'Books Maintenance'
