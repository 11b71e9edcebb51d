SELECT pull_id, count(DISTINCT timelog_id) AS previously_stored, count(DISTINCT timelog_id) FILTER (is_removed) AS removed,
       count(DISTINCT timelog_id) FILTER (is_removed AND archived_at IS NOT NULL) AS removed_on_archived_projects,
       CASE WHEN removed_on_archived_projects > 0 THEN 'archived' WHEN removed * 50 > previously_stored THEN 'over_threshold'
            ELSE 'none' END AS warning
FROM (SELECT DISTINCT pull_id FROM timelog_pages)
LEFT JOIN ${stored_against_pulls} USING (pull_id)
LEFT JOIN projects USING (project_id)
GROUP BY pull_id
