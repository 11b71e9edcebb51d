WITH time AS (
    SELECT task_id, sum(minutes)::BIGINT AS minutes, sum(minutes) FILTER (is_billable) AS billable, count(*) AS entries,
           count(DISTINCT user_id) AS people, min(log_date) AS first_day, max(log_date) AS last_day
    FROM timelogs WHERE minutes > 0 GROUP BY task_id
), joined AS (
    SELECT t, p, w, up.task_id AS parent_id, up.name AS parent_name, coalesce(w.minutes, 0) AS logged,
           if(t.estimate_minutes > 0, t.estimate_minutes, NULL) AS estimated,
           coalesce(t.due_date < DATE '2026-10-14' AND t.status IS DISTINCT FROM 'completed', false) AS overdue,
           CASE WHEN t.task_id = 7001 THEN ('PTO', 970, 970, NULL)
                WHEN t.activity IS NOT NULL THEN (g.activity_group, g.ag_sort, g.activity_sort, g.color)
                WHEN p.company_id = 501 THEN ('Internal', 980, 980, NULL)
                ELSE ('Missing', 999, 999, NULL) END AS bucket
    FROM ${task_facts} t
    LEFT JOIN ${owned_projects} p ON p.project_id = t.project_id
    LEFT JOIN tasks up ON up.task_id = t.parent_task_id
    LEFT JOIN activity_groups g ON g.activity = t.activity
    LEFT JOIN time w ON w.task_id = t.task_id
    WHERE p.archived_at IS NULL
)
SELECT t.task_id, t.task_name, t.web_link AS task_url, p.project_id, p.project_name, p.proj_owner, p.category_name,
       p.client_name, p.status AS project_status, p.is_billable AS project_is_billable, t.tasklist_id, t.tasklist_name,
       t.parent_task_id, t.parent_task_id IS NOT NULL AS has_parent_task, parent_name AS parent_task_name,
       coalesce(parent_id, t.task_id) AS rollup_task_id, if(parent_id IS NULL, t.name, parent_name) AS rollup_task_name,
       t.assignee_names, len(t.assignee_user_ids) AS assignee_count, len(t.assignee_user_ids) > 0 AS has_assignee,
       t.status AS task_status, t.status IS NOT DISTINCT FROM 'completed' AS is_completed, t.priority, t.progress_pct,
       t.is_private, t.sequence_id, t.sequence_id IS NOT NULL AS is_recurring, t.activity,
       t.activity IS NOT NULL AS has_activity,
       bucket[1] AS activity_group, bucket[2] AS ag_sort, bucket[3] AS activity_sort, bucket[4] AS color,
       t.estimate_minutes, t.estimate_minutes / 60 AS estimate_hours, estimated IS NOT NULL AS has_estimate,
       t.start_date, t.due_date, t.due_date IS NOT NULL AS has_due_date, overdue AS is_overdue,
       if(overdue, DATE '2026-10-14' - t.due_date, NULL) AS days_overdue,
       logged / 60 AS logged_hours, coalesce(w.billable, 0) / 60 AS billable_logged_hours,
       coalesce(w.entries, 0) AS time_entry_count, coalesce(w.people, 0) AS time_contributor_count, t.has_time_logged,
       w.first_day AS first_time_logged_date, w.last_day AS last_time_logged_date,
       (logged - estimated) / 60 AS estimate_variance_hours,
       ((2000 * logged + estimated) // (2 * estimated)) / 10 AS pct_of_estimate_used,
       coalesce(logged > estimated, false) AS is_over_estimate, t.created_at, t.updated_at,
       DATE '2026-10-14' - timezone('America/New_York', t.updated_at)::DATE AS days_since_updated,
       DATE '2026-10-14' - w.last_day AS days_since_last_time, coalesce(t.description <> '', false) AS has_description,
       len([gap FOR gap IN [t.assignee_user_ids = [], coalesce(t.estimate_minutes, 0) = 0, t.activity IS NULL,
                            t.due_date IS NULL] IF gap]) AS hygiene_gap_count,
       t.synced_at
FROM joined
