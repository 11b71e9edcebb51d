WITH offered AS (SELECT * EXCLUDE (page_seq, position) FROM ${rolling_entries})
SELECT * FROM offered
UNION ALL SELECT * FROM timelogs
WHERE log_date < DATE '2026-09-01' OR log_date >= DATE '2026-11-01' OR NOT EXISTS (SELECT 1 FROM offered)
