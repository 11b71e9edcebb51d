WITH offered AS (SELECT * FROM ${pulled_people}),
guard AS (SELECT count(*) > 0 AND 2 * count(*) >= (SELECT count(*) FROM people) AS passes FROM offered)
SELECT * FROM offered WHERE (SELECT passes FROM guard)
UNION ALL SELECT * FROM people WHERE NOT (SELECT passes FROM guard)
