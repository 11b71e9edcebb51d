WITH billed AS (
    SELECT *, [1, 1, 2, 3, 4, 5, 5][dayofweek(log_date) + 1]::BIGINT AS day_order,
           log_date - dayofweek(log_date)::INT AS week_start
    FROM timelogs WHERE is_billable
)
SELECT user_id, dayname(week_start + day_order::INT) AS day_bucket, day_order, week_start,
       week_start::VARCHAR AS week_label, sum(hours) AS hours, sum(minutes / 60 * billable_rate) AS billable_revenue
FROM billed GROUP BY ALL
