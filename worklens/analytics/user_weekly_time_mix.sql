WITH weeks AS (
    SELECT user_id, week_start, coalesce(sum(pto_hours), 0) AS pto_hours, coalesce(sum(internal_hours), 0) AS internal_hours,
           coalesce(sum(client_billable_hours), 0) AS client_billable_hours, coalesce(sum(cnb_hours), 0) AS cnb_hours,
           coalesce(sum(no_client_hours), 0) AS no_client_hours, coalesce(sum(total_hours), 0) AS total_hours
    FROM ${user_daily_time_split} GROUP BY ALL
)
SELECT *, client_billable_hours / nullif(round(total_hours - pto_hours, 11), 0) AS billable_share,
       (SELECT sum(o.client_billable_hours) / nullif(round(sum(o.total_hours - o.pto_hours), 11), 0) FROM weeks o
        WHERE o.user_id IS NOT DISTINCT FROM w.user_id AND o.week_start BETWEEN w.week_start - 21 AND w.week_start)
           AS billable_share_4w
FROM weeks w
