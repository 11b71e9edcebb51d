WITH budgets AS (
    SELECT *, CASE WHEN start_text >= '1900' THEN try_cast(left(start_text, 10) AS DATE) END AS budget_start
    FROM ${budget_records} WHERE budget_type = 'FINANCIAL' AND budget_capacity IS NOT NULL
), in_force AS (
    SELECT project_id, make_date(2026, m, 1) AS month_start, budget_id, budget_start, budget_capacity AS monthly_budget
    FROM budgets JOIN range(1, 11) months(m) ON budget_start <= last_day(make_date(2026, m, 1))
    QUALIFY row_number() OVER (PARTITION BY project_id, m ORDER BY budget_start DESC, page_seq, position) = 1
)
SELECT *, (SELECT coalesce(sum(minutes / 60 * billable_rate), 0) FROM timelogs l
           WHERE is_billable AND l.project_id = b.project_id AND date_trunc('month', log_date)::DATE = b.month_start)
           AS billable_revenue
FROM in_force b
