-- Each stored entry once for every pull whose window holds it, and whether that pull lacks it.
WITH pulled AS (
    SELECT DISTINCT pull_id, timelog_id FROM ${pulled_entries} WHERE log_date >= window_start AND log_date < window_end
)
SELECT w.pull_id, l.timelog_id, l.project_id, p.timelog_id IS NULL AS is_removed
FROM (SELECT DISTINCT pull_id, window_start, window_end FROM timelog_pages) w
JOIN timelogs l ON l.log_date >= w.window_start AND l.log_date < w.window_end
LEFT JOIN pulled p ON p.pull_id = w.pull_id AND p.timelog_id = l.timelog_id
