WITH open_tasks AS (
    SELECT r.*, if(assignee_user_ids = [], [NULL], list_distinct(assignee_user_ids)) AS assignees
    FROM ${task_review} r JOIN tasks USING (task_id) WHERE NOT is_completed
), shares AS (
    SELECT unnest(assignees) AS user_id, is_overdue, coalesce(estimate_minutes, 0) = 0 AS is_unestimated,
           greatest(coalesce(estimate_hours, 0) - logged_hours, 0) / len(assignees) AS hours
    FROM open_tasks
)
SELECT user_id, full_name, count(*) AS open_tasks, count(*) FILTER (is_overdue) AS overdue_tasks,
       count(*) FILTER (is_unestimated) AS unestimated_tasks, sum(hours) AS remaining_hours
FROM shares LEFT JOIN people USING (user_id) GROUP BY ALL
