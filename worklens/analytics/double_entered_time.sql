-- Pairs every entry with the equal ones that began no later.
WITH entries AS (
    SELECT user_id, log_date, project_id, task_id, minutes, coalesce(description, '') AS description, timelog_id,
           date_trunc('minute', min(logged_at)) AS start
    FROM timelogs WHERE minutes > 0 AND user_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7
), judged AS (
    SELECT *, EXISTS (
        FROM entries o
        WHERE o.user_id = e.user_id AND o.log_date = e.log_date AND o.minutes = e.minutes
          AND o.description = e.description AND o.project_id IS NOT DISTINCT FROM e.project_id
          AND o.task_id IS NOT DISTINCT FROM e.task_id AND e.start < o.start + to_minutes(o.minutes)
          AND (o.start < e.start OR o.start = e.start AND o.timelog_id < e.timelog_id)) AS repeats
    FROM entries e
)
SELECT user_id, log_date, project_id, task_id, minutes, description, count(*) AS entries,
       min(timelog_id) AS first_timelog_id, max(timelog_id) AS last_timelog_id,
       count(*) FILTER (repeats) AS repeated_entries, if(bool_or(repeats), 'repeated', 'look_alike') AS kind,
       count(*) FILTER (repeats) * minutes / 60 AS surplus_hours
FROM judged GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) > 1
