WITH series AS (
    SELECT project_id, sequence_id, count(*) AS task_count, max(due_date) AS last_due_date,
           ceil((max(due_date) - min(due_date)) / (count(DISTINCT due_date) - 1))::BIGINT AS usual_gap_days
    FROM tasks WHERE sequence_id IS NOT NULL AND is_deleted IS NOT TRUE
    GROUP BY project_id, sequence_id
    HAVING count(DISTINCT due_date) > 1 AND count(*) FILTER (status IS DISTINCT FROM 'completed') = 0
)
SELECT project_id, p.name AS project_name, category_name, client_name, full_name AS proj_owner, sequence_id, task_count,
       last_due_date, usual_gap_days, DATE '2026-10-14' - last_due_date - usual_gap_days AS days_lapsed
FROM series
JOIN (SELECT DISTINCT * FROM projects WHERE archived_at IS NULL) p USING (project_id)
LEFT JOIN people ON user_id = owner_id
WHERE days_lapsed > 0
