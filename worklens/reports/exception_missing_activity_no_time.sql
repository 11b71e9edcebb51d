SELECT p.project_id, p.project_name, p.category_name, p.client_name, p.proj_owner, t.tasklist_id, t.tasklist_name,
       count(*) AS missing_activity_no_time_task_count
FROM ${task_facts} t JOIN ${owned_projects} p USING (project_id)
WHERE t.activity IS NULL AND NOT t.has_time_logged AND t.status IS DISTINCT FROM 'completed'
  AND p.category_name IN ('Books Maintenance', 'Monthly Close', 'Non-Monthly', 'Payroll')
GROUP BY ALL HAVING count(*) >= 3
