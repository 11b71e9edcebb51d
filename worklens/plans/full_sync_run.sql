WITH new_rates AS (
    WITH projects AS (SELECT * FROM ${pulled_projects}), tasks AS (SELECT * FROM ${pulled_tasks}),
         people AS (SELECT * FROM ${pulled_people}), timelogs AS (SELECT * FROM ${rolling_entries})
    SELECT * FROM ${fill_rates}
), pulled AS (
    SELECT endpoint AS stage, count(*) AS records FROM ${landed_records}
    WHERE source_table <> 'timelog_pages' OR page_seq IN (
        SELECT page_seq FROM timelog_pages WHERE pull_id = (SELECT max(pull_id) FROM timelog_pages WHERE pull_mode = 'rolling'))
    GROUP BY ALL
), stored AS (
    SELECT 'projects' AS stage, count(*) AS rows_before, count(*) AS replaced FROM projects
    UNION ALL SELECT 'tasks', count(*), count(*) FROM tasks
    UNION ALL SELECT 'people', count(*), count(*) FROM people
    UNION ALL SELECT 'timelogs', count(*), count(*) FILTER (log_date >= DATE '2026-09-01' AND log_date < DATE '2026-11-01')
              FROM timelogs
), guarded AS (
    SELECT *, if(stage = 'timelogs', offered > 0 OR replaced = 0, offered > 0 AND 2 * offered >= replaced) AS passes
    FROM (SELECT *, (SELECT coalesce(max(total_rows), 0) FROM new_rates WHERE table_name = stage) AS offered FROM stored)
), decided AS (
    SELECT *, CASE WHEN stage = 'tasks' AND NOT (SELECT passes FROM guarded WHERE stage = 'projects') THEN 'skipped'
                   WHEN passes THEN 'success' ELSE 'failed' END AS status
    FROM guarded
)
SELECT stage, status, rows_before, CASE WHEN status = 'success' THEN coalesce(records, 0) END AS rows_pulled,
       CASE WHEN status = 'success' THEN offered END AS rows_written,
       if(status = 'success', rows_before - replaced + offered, rows_before) AS rows_after,
       CASE WHEN status = 'success' THEN coalesce(
           (SELECT list(column_name ORDER BY column_name) FROM new_rates WHERE table_name = stage AND underfilled), [])
       END AS underfilled_columns
FROM decided LEFT JOIN pulled USING (stage)
