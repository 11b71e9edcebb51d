-- Each undeleted task with its assignees' names and whether it has time.
SELECT t.*, t.name AS task_name,
       (SELECT string_agg(p.full_name, ', ' ORDER BY p.full_name)
        FROM unnest(t.assignee_user_ids) a(id) JOIN people p ON p.user_id = a.id) AS assignee_names,
       EXISTS (SELECT 1 FROM timelogs l WHERE l.task_id = t.task_id AND l.minutes > 0) AS has_time_logged
FROM tasks t WHERE t.is_deleted IS NOT TRUE
