WITH offered AS (SELECT * FROM ${pulled_tasks}),
guard AS (SELECT count(*) > 0 AND 2 * count(*) >= (SELECT count(*) FROM tasks) AS passes FROM offered)
SELECT * FROM offered WHERE (SELECT passes FROM guard)
UNION ALL SELECT * FROM tasks WHERE NOT (SELECT passes FROM guard)
