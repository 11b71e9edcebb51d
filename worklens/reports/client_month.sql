WITH each_project AS (SELECT DISTINCT * FROM projects),
months AS (
    SELECT p.client_name, date_trunc('month', l.log_date)::DATE AS month_start,
           coalesce(sum(l.minutes / 60 * l.billable_rate) FILTER (l.is_billable), 0) AS billable_revenue,
           coalesce(sum(l.minutes / 60) FILTER (l.is_billable), 0) AS billable_hours,
           coalesce(sum(l.minutes / 60), 0) AS logged_hours, count(*) AS time_entry_count,
           count(DISTINCT l.project_id) AS project_count
    FROM timelogs l JOIN each_project p USING (project_id)
    WHERE p.client_name IS NOT NULL GROUP BY ALL
)
SELECT m.client_name, m.month_start, strftime(m.month_start, '%Y-%m') AS month_label,
       coalesce(sum(b.budget_capacity), 0) AS monthly_budget, m.billable_revenue, m.billable_hours, m.logged_hours,
       m.time_entry_count, count(b.project_id) AS budgeted_project_count, m.project_count,
       count(b.project_id) > 0 AS has_budget
FROM months m
LEFT JOIN each_project b
  ON b.client_name = m.client_name AND b.category_name = 'Monthly Close' AND b.budget_type = 'FINANCIAL'
 AND b.budget_capacity > 0 AND m.month_start BETWEEN DATE '2026-01-01' AND DATE '2026-10-01'
 AND (m.month_start < date_trunc('month', b.start_date) OR m.month_start > b.end_date) IS NOT TRUE
GROUP BY ALL
