WITH each_project AS (SELECT DISTINCT * FROM projects WHERE client_name IS NOT NULL),
budgets AS (
    SELECT client_name, sum(budget_capacity) AS monthly_budget FROM each_project
    WHERE category_name = 'Monthly Close' AND budget_type = 'FINANCIAL' AND budget_capacity > 0
      AND (start_date > DATE '2026-10-31' OR end_date < DATE '2026-10-01') IS NOT TRUE
    GROUP BY ALL
), billed AS (
    SELECT client_name, log_date, minutes / 60 * billable_rate AS revenue
    FROM timelogs l JOIN each_project USING (project_id)
    WHERE l.is_billable AND log_date BETWEEN DATE '2026-07-01' AND DATE '2026-10-13'
), pace AS (
    SELECT client_name, DATE '2026-10-01' AS month_start, monthly_budget,
           coalesce(sum(revenue) FILTER (month(log_date) = 10), 0) AS revenue_so_far,
           coalesce(sum(revenue) FILTER (month(log_date) < 10 AND day(log_date) < 14), 0) / 3 AS usual_so_far,
           coalesce(sum(revenue) FILTER (day(log_date) >= 14), 0) / 3 AS usual_still_to_come
    FROM budgets LEFT JOIN billed USING (client_name) GROUP BY client_name, monthly_budget
)
SELECT *, revenue_so_far + usual_still_to_come AS projected_revenue, projected_revenue / monthly_budget AS projected_ratio
FROM pace
