WITH days AS (
    SELECT DATE '2026-06-28' + (n // 5 * 7)::INT AS week_start, n % 5 + 1 AS day_order,
           CASE WHEN n = 79 THEN 'plug' WHEN n >= 77 THEN 'minimum' ELSE 'actual' END AS value_type
    FROM range(80) calendar(n)
), lines AS (
    SELECT t.user_id, t.email AS user_email, t.first_name, t.last_name, d.week_start, d.day_order, t.daily_min_bill,
           t.daily_min_bill * t.user_rate AS daily_min_revenue, d.value_type,
           CASE d.value_type WHEN 'actual' THEN coalesce(a.hours, 0) WHEN 'minimum' THEN t.daily_min_bill END AS hours,
           CASE d.value_type WHEN 'actual' THEN coalesce(a.billable_revenue, 0) WHEN 'minimum' THEN daily_min_revenue END
               AS revenue
    FROM ${user_minimum_targets} t
    JOIN days d ON true
    LEFT JOIN ${user_daily_billable_hours} a
      ON a.user_id = t.user_id AND a.week_start = d.week_start AND a.day_order = d.day_order
), gaps AS (
    SELECT *, 5 * daily_min_bill - sum(hours) OVER week AS hours_gap,
           5 * daily_min_revenue - sum(revenue) OVER week AS revenue_gap
    FROM lines WINDOW week AS (PARTITION BY user_id, week_start)
), plugged AS (
    SELECT * REPLACE (if(value_type = 'plug', if(hours_gap < 0, 0, hours_gap), hours) AS hours,
                      if(value_type = 'plug', if(revenue_gap < 0, 0, revenue_gap), revenue) AS revenue)
    FROM gaps
)
SELECT user_id, user_email, first_name, last_name, week_start, week_start::VARCHAR AS week_label,
       dayname(week_start + day_order::INT) AS day_bucket, day_order, daily_min_bill, daily_min_revenue, value_type,
       hours, revenue AS billable_revenue, hours / nullif(daily_min_bill, 0) AS pct_of_min
FROM plugged
