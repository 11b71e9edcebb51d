WITH offered AS (SELECT * FROM ${pulled_projects}),
guard AS (SELECT count(*) > 0 AND 2 * count(*) >= (SELECT count(*) FROM projects) AS passes FROM offered)
SELECT * FROM offered WHERE (SELECT passes FROM guard)
UNION ALL SELECT * FROM projects WHERE NOT (SELECT passes FROM guard)
