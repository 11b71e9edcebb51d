WITH skipped AS (SELECT status = 'skipped' AS is_so FROM ${full_sync_run} WHERE stage = 'tasks'),
seen AS (
    SELECT ['stopped', 'restarted'] AS phases, 'projects' AS table_name, project_id AS id, synced_at FROM ${sync_projects}
    UNION ALL SELECT ['stopped', 'restarted'], 'tasks', task_id, synced_at FROM ${sync_tasks} WHERE NOT (FROM skipped)
    UNION ALL SELECT ['stopped', 'restarted'], 'tasks', task_id, synced_at FROM tasks WHERE (FROM skipped)
    UNION ALL SELECT ['stopped', 'restarted'], 'people', user_id, synced_at FROM ${sync_people}
    UNION ALL SELECT ['stopped'], 'timelogs', timelog_id, synced_at FROM timelogs
    UNION ALL SELECT ['restarted'], 'timelogs', timelog_id, synced_at FROM ${sync_timelogs_window}
    UNION ALL SELECT ['stopped', 'restarted'], unnest(['projects', 'tasks', 'people', 'timelogs']), NULL, NULL
)
SELECT phase, table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (synced_at = TIMESTAMPTZ '2026-10-15 02:30:00+00') AS fresh_rows
FROM (SELECT unnest(phases) AS phase, * FROM seen) GROUP BY ALL
