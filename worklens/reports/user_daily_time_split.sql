WITH classed AS (
    SELECT *, CASE WHEN task_id = 7001 THEN 'pto' WHEN company_id IS NULL THEN 'no_client' WHEN company_id = 501 THEN 'internal'
                   WHEN is_billable THEN 'billable' ELSE 'cnb' END AS class
    FROM ${timelog_detail}
), days AS (
    SELECT log_date, log_week_start, user_id, user_name, user_email, company_id, client_name, activity, activity_group,
           ag_sort, activity_sort, color,
           sum(if(class = 'pto', hours, 0)) AS pto_hours, sum(if(class = 'internal', hours, 0)) AS internal_hours,
           sum(if(class = 'billable', hours, 0)) AS client_billable_hours, sum(if(class = 'cnb', hours, 0)) AS cnb_hours,
           sum(if(class = 'no_client', hours, 0)) AS no_client_hours, sum(hours) AS total_hours, count(*) AS time_entry_count
    FROM classed GROUP BY ALL
)
SELECT log_date, log_week_start AS week_start, log_week_start::VARCHAR AS week_label, user_id, user_name, user_email,
       company_id, client_name,
       CASE WHEN company_id IS NULL THEN 'No client' WHEN company_id = 501 THEN 'Internal' ELSE 'External' END AS client_type,
       activity, activity_group, ag_sort, activity_sort, color, pto_hours,
       if(pto_hours = 0, 0, pto_hours / (SELECT nullif(max(pto_day), 0) FROM user_minimums m WHERE m.user_id = days.user_id))
           AS pto_in_days,
       internal_hours, client_billable_hours, cnb_hours, no_client_hours, total_hours, time_entry_count
FROM days
