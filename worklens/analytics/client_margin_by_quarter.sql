SELECT client_name, year(log_date) || '-Q' || quarter(log_date) AS quarter_label,
       coalesce(sum(minutes / 60 * billable_rate) FILTER (l.is_billable), 0) AS billable_revenue,
       coalesce(sum(minutes / 60 * cost_rate), 0) AS labor_cost,
       coalesce(sum(minutes / 60) FILTER (cost_rate IS NULL), 0) AS uncosted_hours,
       billable_revenue - labor_cost AS margin, margin / nullif(billable_revenue, 0) AS margin_ratio
FROM timelogs l JOIN ${owned_projects} USING (project_id)
WHERE client_name IS NOT NULL AND company_id IS DISTINCT FROM 501
GROUP BY 1, 2
