WITH pulled AS (SELECT * FROM ${pulled_entries} WHERE log_date >= window_start AND log_date < window_end),
entries AS (
    SELECT pull_id, true AS is_pulled, project_id, log_date, minutes, is_billable, billable_rate FROM pulled
    UNION ALL
    SELECT pull_id, false, project_id, log_date, minutes, is_billable, billable_rate
    FROM timelogs JOIN (SELECT DISTINCT pull_id, window_start, window_end FROM pulled)
      ON log_date >= window_start AND log_date < window_end
), months AS (
    SELECT pull_id, client_name, date_trunc('month', log_date)::DATE AS month_start,
           coalesce(sum(minutes) FILTER (NOT is_pulled), 0) / 60 AS stored_hours,
           coalesce(sum(minutes) FILTER (is_pulled), 0) / 60 AS pulled_hours,
           coalesce(sum(minutes / 60 * billable_rate) FILTER (is_billable AND NOT is_pulled), 0) AS stored_revenue,
           coalesce(sum(minutes / 60 * billable_rate) FILTER (is_billable AND is_pulled), 0) AS pulled_revenue
    FROM entries LEFT JOIN (SELECT DISTINCT project_id, client_name FROM projects) USING (project_id)
    GROUP BY ALL
)
SELECT *, pulled_revenue - stored_revenue AS revenue_change, month_start < DATE '2026-10-01' AS is_over
FROM months WHERE stored_hours <> pulled_hours OR abs(revenue_change) > 0.001
