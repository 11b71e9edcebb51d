WITH pulled AS (SELECT * FROM ${pulled_entries} WHERE log_date >= window_start AND log_date < window_end),
applied AS (SELECT DISTINCT pull_id, window_start, window_end FROM pulled),
candidates AS (
    SELECT log_date, pull_id, timelog_id, minutes, is_billable FROM pulled
    UNION ALL SELECT log_date, NULL, timelog_id, minutes, is_billable FROM timelogs
)
SELECT log_date, pull_id, count(*) AS row_count, count(DISTINCT timelog_id) AS distinct_ids,
       coalesce(sum(minutes), 0)::BIGINT AS total_minutes,
       coalesce(sum(minutes) FILTER (is_billable), 0)::BIGINT AS billable_minutes
FROM candidates c
WHERE pull_id IS NOT DISTINCT FROM (SELECT max(pull_id) FROM applied WHERE c.log_date >= window_start AND c.log_date < window_end)
GROUP BY ALL
