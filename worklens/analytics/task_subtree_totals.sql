WITH RECURSIVE below AS (
    SELECT task_id AS top_id, task_id, 0::BIGINT AS links FROM ${task_tree_roots} WHERE tree_status <> 'loop'
    UNION ALL
    SELECT top_id, t.task_id, links + 1 FROM tasks t JOIN below ON below.task_id = t.parent_task_id
), time AS (
    SELECT task_id, sum(minutes) AS minutes FROM timelogs WHERE minutes > 0 GROUP BY ALL
)
SELECT top_id AS task_id, count(*) AS subtree_tasks, max(links) AS height,
       coalesce(sum(estimate_minutes), 0)::BIGINT AS subtree_estimate_minutes,
       coalesce(sum(minutes) FILTER (links = 0), 0)::BIGINT AS own_logged_minutes,
       coalesce(sum(minutes), 0)::BIGINT AS subtree_logged_minutes
FROM below JOIN tasks USING (task_id) LEFT JOIN time USING (task_id)
GROUP BY top_id
