-- The entries of the newest rolling pull that are dated in the rolling window.
SELECT * EXCLUDE (pull_id, pull_mode, window_start, window_end)
FROM ${pulled_entries}
WHERE pull_id = (SELECT max(pull_id) FROM timelog_pages WHERE pull_mode = 'rolling')
  AND log_date >= DATE '2026-09-01' AND log_date < DATE '2026-11-01'
