WITH live AS (SELECT * FROM ${live_projects}),
pulled AS (SELECT task_id, project_id FROM ${task_records}),
members AS (
    SELECT 'A' AS scope, project_id FROM live WHERE archived_on IS NULL AND plain_status = 'active'
    UNION SELECT 'B', project_id FROM live WHERE in_scope
    UNION SELECT 'C', project_id FROM live WHERE archived_on IS NULL OR in_scope
    UNION SELECT 'D', project_id FROM live
), counts AS (
    SELECT scope, count(DISTINCT project_id) AS project_count, count(DISTINCT task_id) AS task_count
    FROM (VALUES ('A'), ('B'), ('C'), ('D')) k(scope) LEFT JOIN members USING (scope) LEFT JOIN pulled USING (project_id)
    GROUP BY scope
    UNION ALL SELECT 'site', NULL, count(DISTINCT task_id) FROM pulled
)
SELECT *, task_count < (SELECT task_count FROM counts WHERE scope = 'site') AS narrower_than_site FROM counts
