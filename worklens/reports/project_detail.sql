WITH work AS (
    SELECT project_id, count(*) AS tasks, count(*) FILTER (status = 'completed') AS completed
    FROM tasks WHERE is_deleted IS NOT TRUE GROUP BY ALL
), time AS (
    SELECT project_id, sum(minutes) AS minutes, sum(minutes) FILTER (is_billable) AS billable, count(*) AS entries,
           max(log_date) AS last_day
    FROM timelogs WHERE minutes > 0 GROUP BY ALL
)
SELECT p.project_id, p.project_name, p.web_link AS project_url, p.description, p.client_name, p.company_id,
       p.category_name, p.status AS project_status, p.sub_status, p.is_billable AS project_is_billable, p.proj_owner,
       creator.full_name AS created_by_name, closer.full_name AS completed_by_name, p.start_date, p.end_date,
       p.created_at, p.updated_at, p.completed_at, p.completed_at IS NOT NULL AS is_completed,
       coalesce(p.completed_at IS NULL AND p.end_date < DATE '2026-10-14', false) AS is_past_end_date,
       DATE '2026-10-14' - timezone('America/New_York', p.updated_at)::DATE AS days_since_updated,
       p.budget_capacity, p.budget_used, p.budget_left, coalesce(p.budget_capacity > 0, false) AS has_budget,
       CASE WHEN p.budget_capacity > 0
            THEN round((100 * p.budget_used / p.budget_capacity)::DECIMAL(30, 8), 1)::DOUBLE END AS pct_of_budget_used,
       coalesce(p.budget_capacity > 0 AND p.budget_used > p.budget_capacity, false) AS is_over_budget,
       coalesce(tasks, 0) AS task_count, coalesce(tasks - completed, 0) AS open_task_count,
       coalesce(completed, 0) AS completed_task_count, coalesce(minutes, 0) / 60 AS logged_hours,
       coalesce(billable, 0) / 60 AS billable_logged_hours, coalesce(entries, 0) AS time_entry_count,
       last_day AS last_time_logged_date, DATE '2026-10-14' - last_day AS days_since_last_time, p.synced_at
FROM ${owned_projects} p
LEFT JOIN work USING (project_id)
LEFT JOIN time USING (project_id)
LEFT JOIN people creator ON creator.user_id = p.created_by
LEFT JOIN people closer ON closer.user_id = p.completed_by
WHERE p.archived_at IS NULL
