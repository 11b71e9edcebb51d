WITH findings AS (
    SELECT project_id, 1 AS rule FROM ${exception_missing_activity_with_time}
    UNION ALL SELECT project_id, 2 FROM ${exception_missing_activity_no_time}
    UNION ALL SELECT project_id, 3 FROM ${exception_missing_estimate}
    UNION ALL SELECT project_id, 4 FROM ${exception_billable_internal_time}
    UNION ALL SELECT project_id, 5 FROM ${exception_long_time_entries}
    UNION ALL SELECT project_id, 6 FROM ${exception_recurring_compliance}
    UNION ALL SELECT project_id, 7 FROM ${exception_time_without_task}
)
SELECT owner_id, proj_owner,
       count(*) FILTER (rule = 1) AS missing_activity_with_time, count(*) FILTER (rule = 2) AS missing_activity_lists,
       count(*) FILTER (rule = 3) AS missing_estimate, count(*) FILTER (rule = 4) AS billable_internal,
       count(*) FILTER (rule = 5) AS long_entries, count(*) FILTER (rule = 6) AS not_recurring,
       count(*) FILTER (rule = 7) AS time_without_task, count(*) AS total_findings
FROM findings LEFT JOIN ${owned_projects} USING (project_id)
GROUP BY ALL
