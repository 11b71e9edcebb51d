-- Runs each audit's own statement over the tables as the sync leaves them.
WITH skipped AS MATERIALIZED (SELECT status = 'skipped' AS is_so FROM ${full_sync_run} WHERE stage = 'tasks'),
new_projects AS MATERIALIZED (FROM ${sync_projects}),
new_tasks AS MATERIALIZED (FROM ${sync_tasks} WHERE NOT (FROM skipped) UNION ALL FROM tasks WHERE (FROM skipped)),
new_people AS MATERIALIZED (FROM ${sync_people}),
new_timelogs AS MATERIALIZED (FROM ${sync_timelogs_window})
FROM (
    WITH projects AS (FROM new_projects), tasks AS (FROM new_tasks), people AS (FROM new_people),
         timelogs AS (FROM new_timelogs)
    SELECT finding, project_id::VARCHAR AS subject, project_name, client_name, NULL::BIGINT AS affected_rows
    FROM ${budget_setup_report} WHERE finding <> 'with_target'
    UNION ALL SELECT 'excluded_status', status, NULL, NULL, sum(record_count)::BIGINT
              FROM ${task_scope_breakdown} WHERE scope_bucket = 'excluded_not_active' GROUP BY status
    UNION ALL SELECT 'unmapped_activity', activity, NULL, NULL, task_count FROM ${unmapped_activities}
    UNION ALL SELECT 'color_drift', activity, NULL, NULL, NULL FROM ${activity_color_drift}
    UNION ALL SELECT 'unresolved_user', user_id::VARCHAR, NULL, NULL, entries FROM ${unresolved_timelog_users}
    UNION ALL SELECT 'join_gap', gap, NULL, NULL, entries FROM ${timelog_join_coverage} WHERE warning
    UNION ALL SELECT 'underfilled', table_name || '.' || column_name, NULL, NULL, total_rows - populated_rows
              FROM ${fill_rates} WHERE underfilled
)
