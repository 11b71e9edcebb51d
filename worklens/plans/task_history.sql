WITH synced AS ${sync_tasks},
compared AS (
    SELECT coalesce(o.task_id, n.task_id) AS task_id, o.task_id IS NULL AS is_added, n.task_id IS NULL AS is_removed,
           list_filter([
               if(o.project_id IS DISTINCT FROM n.project_id, 'project_id', NULL),
               if(o.parent_task_id IS DISTINCT FROM n.parent_task_id, 'parent_task_id', NULL),
               if(o.name IS DISTINCT FROM n.name, 'name', NULL),
               if(o.status IS DISTINCT FROM n.status, 'status', NULL),
               if(o.activity IS DISTINCT FROM n.activity, 'activity', NULL),
               if(o.estimate_minutes IS DISTINCT FROM n.estimate_minutes, 'estimate_minutes', NULL),
               if(o.due_date IS DISTINCT FROM n.due_date, 'due_date', NULL),
               if(o.assignee_user_ids IS DISTINCT FROM n.assignee_user_ids, 'assignee_user_ids', NULL),
               if(o.is_deleted IS DISTINCT FROM n.is_deleted, 'is_deleted', NULL)
           ], lambda differing: differing IS NOT NULL AND o.task_id = n.task_id) AS changed_columns,
           n.project_id, n.parent_task_id, n.name, n.status, n.activity, n.estimate_minutes, n.due_date,
           n.assignee_user_ids, n.is_deleted
    FROM tasks o FULL JOIN synced n ON o.task_id = n.task_id
), versions AS (
    SELECT task_id, 1::BIGINT AS version, 'added' AS change, []::VARCHAR[] AS changed_columns, project_id,
           parent_task_id, name, status, activity, estimate_minutes, due_date, assignee_user_ids, is_deleted,
           synced_at AS valid_from
    FROM tasks
    UNION ALL
    SELECT task_id, if(is_added, 1, 2), CASE WHEN is_added THEN 'added' WHEN is_removed THEN 'removed' ELSE 'changed' END,
           * EXCLUDE (task_id, is_added, is_removed), TIMESTAMPTZ '2026-10-15 02:30:00+00'
    FROM compared WHERE is_added OR is_removed OR len(changed_columns) > 0
)
SELECT *, lead(valid_from) OVER (PARTITION BY task_id ORDER BY version) AS valid_to FROM versions
