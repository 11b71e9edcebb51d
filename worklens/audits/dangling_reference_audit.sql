WITH links(reference, ids, known) AS (
    VALUES ('timelogs.project_id', (SELECT list(project_id) FROM timelogs), 'projects'),
           ('tasks.project_id', (SELECT list(project_id) FROM tasks), 'projects'),
           ('timelogs.task_id', (SELECT list(task_id) FROM timelogs), 'tasks'),
           ('tasks.parent_task_id', (SELECT list(parent_task_id) FROM tasks), 'tasks'),
           ('timelogs.user_id', (SELECT list(user_id) FROM timelogs), 'people'),
           ('timelogs.logged_by_user_id', (SELECT list(logged_by_user_id) FROM timelogs), 'people'),
           ('timelogs.edited_by_user_id', (SELECT list(edited_by_user_id) FROM timelogs), 'people'),
           ('tasks.assignee_user_ids', (SELECT flatten(list(assignee_user_ids)) FROM tasks), 'people'),
           ('projects.owner_id', (SELECT list(owner_id) FROM projects), 'people'),
           ('projects.created_by', (SELECT list(created_by) FROM projects), 'people'),
           ('projects.completed_by', (SELECT list(completed_by) FROM projects), 'people'),
           ('user_minimums.user_id', (SELECT list(user_id) FROM user_minimums), 'people')
), targets AS (
    SELECT 'projects' AS known, project_id AS id FROM projects
    UNION SELECT 'tasks', task_id FROM tasks
    UNION SELECT 'people', user_id FROM people
)
SELECT reference, count(v.id) AS value_count, count(v.id) FILTER (t.id IS NULL) AS dangling_count,
       count(DISTINCT v.id) FILTER (t.id IS NULL) AS dangling_ids
FROM (SELECT reference, known, unnest(list_append(ids, NULL)) AS id FROM links) v
LEFT JOIN targets t ON t.known = v.known AND t.id = v.id
GROUP BY reference
