WITH joined AS (
    SELECT l, p, t, u, g, up.task_id AS parent_id, up.name AS parent_name, logger.full_name AS logged_by_name,
           editor.full_name AS edited_by_name,
           CASE WHEN l.task_id = 7001 THEN ('PTO', 970, 970, NULL)
                WHEN t.activity IS NOT NULL THEN (g.activity_group, g.ag_sort, g.activity_sort, g.color)
                WHEN p.company_id = 501 THEN ('Internal', 980, 980, NULL)
                ELSE ('Missing', 999, 999, NULL) END AS bucket
    FROM timelogs l
    LEFT JOIN ${owned_projects} p ON p.project_id = l.project_id
    LEFT JOIN tasks t ON t.task_id = l.task_id
    LEFT JOIN tasks up ON up.task_id = t.parent_task_id
    LEFT JOIN activity_groups g ON g.activity = t.activity
    LEFT JOIN people u ON u.user_id = l.user_id
    LEFT JOIN people logger ON logger.user_id = l.logged_by_user_id
    LEFT JOIN people editor ON editor.user_id = l.edited_by_user_id
)
SELECT l.timelog_id, l.log_date, l.log_date - dayofweek(l.log_date)::INT AS log_week_start,
       date_trunc('month', l.log_date)::DATE AS log_month, l.minutes, l.minutes / 60 AS hours, l.is_billable,
       CASE l.is_billable WHEN true THEN 'Billable' WHEN false THEN 'Non-billable' ELSE 'Unknown' END AS billable_status,
       l.is_out_of_scope, l.description AS timelog_description, l.is_locked,
       timezone('America/New_York', l.created_at) AS timelog_created_at,
       timezone('America/New_York', l.updated_at) AS timelog_updated_at,
       l.billable_rate, if(l.is_billable, l.minutes / 60 * l.billable_rate, NULL) AS billable_amount,
       l.user_id, u.first_name AS user_name, u.email AS user_email, u.user_type, u.is_deleted AS user_is_deleted,
       l.logged_by_user_id, logged_by_name, l.edited_by_user_id, edited_by_name,
       p.project_id, p.project_name, p.category_name, p.company_id, p.client_name, p.proj_owner,
       p.status AS project_status, p.archived_at IS NOT NULL AS project_is_archived,
       l.task_id, t.name AS task_name, t.tasklist_id, t.tasklist_name, t.activity,
       bucket[1] AS activity_group, bucket[2] AS ag_sort, bucket[3] AS activity_sort, bucket[4] AS color,
       t.status AS task_status, t.is_deleted AS task_is_deleted, t.estimate_minutes, t.due_date AS task_due_date,
       t.parent_task_id, parent_name AS parent_task_name, coalesce(parent_id, t.task_id) AS rollup_task_id,
       if(parent_id IS NULL, t.name, parent_name) AS rollup_task_name, t.sequence_id,
       CASE WHEN t.task_id IS NOT NULL THEN 'Task matched' WHEN l.task_id IS NULL THEN 'No task (project-level time)'
            ELSE 'Task outside tasks-table scope' END AS task_join_status,
       l.synced_at
FROM joined
