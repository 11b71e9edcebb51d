-- The group columns are those of the sample lookup.
WITH revenue AS (
    SELECT client_name, sum(billable_amount) AS total, sum(hours) FILTER (is_billable) AS hours,
           sum(billable_amount) FILTER (activity_group = 'Ledger Work') AS ledger_work,
           sum(billable_amount) FILTER (activity_group = 'Cash & Billing') AS cash_billing,
           sum(billable_amount) FILTER (activity_group = 'People Ops') AS people_ops,
           sum(billable_amount) FILTER (activity_group = 'Planning') AS planning,
           sum(billable_amount) FILTER (activity_group = 'Assurance') AS assurance,
           sum(billable_amount) FILTER (activity_group = 'Account Care') AS account_care,
           sum(billable_amount) FILTER (activity_group = 'Missing') AS missing,
           sum(billable_amount) FILTER (activity_group IS NULL OR activity_group IN ('PTO', 'Internal')) AS ungrouped
    FROM ${timelog_detail}
    WHERE log_date BETWEEN DATE '2026-07-01' AND DATE '2026-09-30'
      AND client_name IS NOT NULL AND company_id IS DISTINCT FROM 501
    GROUP BY ALL
), budgets AS (
    SELECT client_name, sum(monthly_budget) AS budget FROM ${client_month}
    WHERE month_label BETWEEN '2026-07' AND '2026-09' GROUP BY ALL
)
SELECT client_name, DATE '2026-07-01' AS window_start, DATE '2026-09-30' AS window_end,
       '2026-07 to 2026-09' AS window_label, coalesce(budget, 0) / 3 AS avg_monthly_budget,
       total / 3 AS avg_monthly_revenue, total AS total_revenue, hours / 3 AS avg_monthly_billable_hours,
       coalesce(ledger_work, 0) / 3 AS avg_revenue_ledger_work, coalesce(cash_billing, 0) / 3 AS avg_revenue_cash_billing,
       coalesce(people_ops, 0) / 3 AS avg_revenue_people_ops, coalesce(planning, 0) / 3 AS avg_revenue_planning,
       coalesce(assurance, 0) / 3 AS avg_revenue_assurance, coalesce(account_care, 0) / 3 AS avg_revenue_account_care,
       coalesce(missing, 0) / 3 AS avg_revenue_missing, coalesce(ungrouped, 0) / 3 AS avg_revenue_ungrouped
FROM revenue LEFT JOIN budgets USING (client_name)
WHERE round(total, 6) >= 6000
