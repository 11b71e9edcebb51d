SELECT row_number() OVER (ORDER BY entries DESC, project_id NULLS LAST) AS place, project_id, project_name, entries
FROM (SELECT project_id, count(*) AS entries FROM timelogs ANTI JOIN tasks USING (task_id) WHERE task_id IS NOT NULL GROUP BY ALL)
LEFT JOIN ${owned_projects} USING (project_id)
QUALIFY place <= 10
