WITH running AS (
    SELECT client_name, log_month AS month_start, log_date,
           sum(sum(billable_amount)) OVER (PARTITION BY client_name, log_month ORDER BY log_date) AS so_far
    FROM ${timelog_detail} GROUP BY client_name, log_month, log_date
)
SELECT client_name, month_start, monthly_budget, billable_revenue,
       min(log_date) FILTER (so_far - monthly_budget > 0.001) AS passed_on
FROM ${client_month} JOIN running USING (client_name, month_start)
WHERE has_budget GROUP BY ALL
