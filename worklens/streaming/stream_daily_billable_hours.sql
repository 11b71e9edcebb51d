SELECT user_id, log_date - dayofweek(log_date)::INT AS week_start,
       [1, 1, 2, 3, 4, 5, 5][dayofweek(log_date) + 1]::BIGINT AS day_order, count(*) AS entries, sum(hours) AS hours,
       sum(minutes / 60 * billable_rate) AS billable_revenue
FROM timelogs WHERE is_billable GROUP BY ALL
