-- The rows that the tasks stage offers.
WITH sideload AS (
    SELECT count(*) > 0 AS is_present FROM ${landed_pages}
    WHERE source_table = 'task_pages' AND json_type(doc, '$.included.customfieldTasks') <> 'NULL'
), activities AS (
    SELECT task_id, activity FROM ${task_activity_sideload} WHERE (SELECT is_present FROM sideload)
    UNION ALL SELECT task_id, activity FROM ${task_activity_fallback} WHERE NOT (SELECT is_present FROM sideload)
)
SELECT task_id, project_id, tasklist_id, tasklist_name, parent_task_id, sequence_id, name, description, status, priority,
       progress_pct, estimate_minutes, start_date, due_date, assignee_user_ids, tag_ids, is_private, is_archived,
       activity, 'https://work.example/app/tasks/' || task_id AS web_link, created_at, created_by, updated_at,
       updated_by, TIMESTAMPTZ '2026-10-15 02:30:00+00' AS synced_at, is_deleted
FROM ${task_records} LEFT JOIN activities USING (task_id)
WHERE outcome IN ('kept', 'kept_deleted')
