-- Lists every working day of every person and numbers the runs of empty ones.
WITH logged AS (
    SELECT DISTINCT user_id, log_date + CASE dayofweek(log_date) WHEN 0 THEN 1 WHEN 6 THEN -1 ELSE 0 END AS day
    FROM timelogs WHERE minutes > 0
), days AS (
    SELECT user_id, full_name, DATE '2026-06-29' + unnest(range(107))::INTEGER AS day FROM people
    WHERE is_deleted IS NOT TRUE AND user_id IN (SELECT user_id FROM user_minimums WHERE min_bill > 0)
), runs AS (
    SELECT d.*, l.day IS NULL AS is_empty, count(l.day) OVER (PARTITION BY d.user_id ORDER BY d.day) AS run
    FROM days d LEFT JOIN logged l ON l.user_id = d.user_id AND l.day = d.day
    WHERE dayofweek(d.day) BETWEEN 1 AND 5
)
SELECT user_id, full_name, min(day) AS first_day, max(day) AS last_day, count(*) AS working_days,
       max(day) = DATE '2026-10-13' AS is_ongoing
FROM runs WHERE is_empty GROUP BY user_id, full_name, run HAVING count(*) >= 3
