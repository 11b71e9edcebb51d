-- Lists every minute of every entry and counts how often each occurs.
WITH entries AS (
    SELECT DISTINCT timelog_id, user_id, date_trunc('minute', logged_at AT TIME ZONE 'UTC') AS started, minutes
    FROM timelogs
    WHERE minutes > 0 AND task_id IS DISTINCT FROM 7001 AND user_id IS NOT NULL AND logged_at IS NOT NULL
), clock AS (
    SELECT user_id, started + to_minutes(passed) AS tick, count(*) AS under_way
    FROM (SELECT *, unnest(range(minutes)) AS passed FROM entries) GROUP BY ALL
)
SELECT user_id, full_name, tick::DATE AS day, sum(under_way)::BIGINT AS logged_minutes, count(*) AS clock_minutes,
       sum(under_way - 1)::BIGINT AS doubled_minutes, max(under_way) AS most_at_once
FROM clock LEFT JOIN people USING (user_id)
GROUP BY ALL HAVING max(under_way) > 1
