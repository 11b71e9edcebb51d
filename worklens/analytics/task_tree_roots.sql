WITH RECURSIVE placed AS (
    SELECT task_id, task_id AS root_task_id, name AS root_task_name, 0::BIGINT AS depth,
           if(parent_task_id IS NULL, 'rooted', 'lost_parent') AS tree_status
    FROM tasks t WHERE NOT EXISTS (SELECT 1 FROM tasks up WHERE up.task_id = t.parent_task_id)
    UNION ALL
    SELECT t.task_id, root_task_id, root_task_name, depth + 1, tree_status
    FROM tasks t JOIN placed ON placed.task_id = t.parent_task_id
)
SELECT task_id, root_task_id, root_task_name, depth, coalesce(tree_status, 'loop') AS tree_status
FROM tasks LEFT JOIN placed USING (task_id)
