WITH gaps AS (
    SELECT 'missing_project' AS gap, count(*) AS entries, sum(minutes) AS minutes FROM timelogs ANTI JOIN projects USING (project_id)
    UNION ALL SELECT 'missing_task', count(task_id), sum(minutes) FILTER (task_id IS NOT NULL)
              FROM timelogs ANTI JOIN tasks USING (task_id)
    UNION ALL SELECT 'no_task', count(*), sum(minutes) FROM timelogs WHERE task_id IS NULL
)
SELECT gap, entries, round(coalesce(minutes, 0) / 6) / 10 AS hours, entries > 0 AND gap <> 'no_task' AS warning FROM gaps
