WITH members AS (
    SELECT task_id, project_id, tasklist_name, estimate_minutes, try_cast(tasklist_name[7:] || '-01' AS DATE) AS period_start
    FROM tasks
    WHERE is_deleted IS NOT TRUE AND regexp_full_match(tasklist_name, 'Close [0-9]{4}-(0[1-9]|1[0-2])')
      AND project_id IN (SELECT project_id FROM projects WHERE category_name = 'Monthly Close')
), per_task AS (
    SELECT m.*,
           sum(minutes) FILTER (datediff('month', period_start, log_date) <= 0) AS through,
           sum(minutes) FILTER (datediff('month', period_start, log_date) = 1) AS next,
           sum(minutes) FILTER (datediff('month', period_start, log_date) > 1) AS later, sum(minutes) AS logged
    FROM members m LEFT JOIN timelogs l ON l.task_id = m.task_id AND l.minutes > 0 GROUP BY ALL
)
SELECT project_id, tasklist_name, period_start, count(*) AS task_count,
       coalesce(sum(estimate_minutes), 0) / 60 AS estimate_hours, coalesce(sum(logged), 0) / 60 AS logged_hours,
       coalesce(sum(through), 0) / 60 AS hours_through_period, coalesce(sum(next), 0) / 60 AS hours_next_month,
       coalesce(sum(later), 0) / 60 AS hours_later,
       CASE WHEN estimate_hours > 0 THEN logged_hours / estimate_hours END AS estimate_ratio, hours_later > 0 AS ran_long
FROM per_task GROUP BY 1, 2, 3
