SELECT period, client_name, count(*) AS client_months, count(*) FILTER (NOT has_budget) AS unbudgeted_months,
       sum(billable_revenue) AS billable_revenue, sum(monthly_budget) AS budget,
       sum(billable_revenue) / nullif(sum(monthly_budget), 0) AS budget_ratio
FROM ${client_month}
JOIN (VALUES ('last_month', '2026-09', '2026-09'), ('last_quarter', '2026-07', '2026-09'),
             ('year_to_date', '2026-01', '2026-10')) k(period, first_month, last_month)
  ON month_label BETWEEN first_month AND last_month
GROUP BY period, ROLLUP (client_name)
