WITH fresh AS (
    SELECT * FROM ${rolling_entries}
    QUALIFY row_number() OVER (PARTITION BY timelog_id ORDER BY page_seq DESC, position DESC) = 1
), stored AS (
    SELECT * FROM timelogs WHERE log_date >= DATE '2026-09-01' AND log_date < DATE '2026-11-01'
)
SELECT timelog_id,
       CASE WHEN count(o.log_date) = 0 THEN 'insert' WHEN n.log_date IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       count(o.log_date) AS old_rows, sum(o.minutes)::BIGINT AS old_minutes, n.log_date AS new_log_date,
       n.minutes AS new_minutes
FROM stored o FULL JOIN fresh n USING (timelog_id)
GROUP BY timelog_id, n.log_date, n.minutes
HAVING NOT bool_or((o.task_id, o.project_id, o.user_id, o.log_date, o.minutes, o.is_billable)
    IS NOT DISTINCT FROM (n.task_id, n.project_id, n.user_id, n.log_date, n.minutes, n.is_billable))
