WITH backfilled AS (
    SELECT timelog_id, log_date, minutes, synced_at FROM ${pulled_entries}
    WHERE pull_id = (SELECT max(pull_id) FROM timelog_pages WHERE pull_mode = 'backfill' AND window_start = DATE '2026-03-01')
      AND date_trunc('month', log_date) = DATE '2026-03-01'
), final AS (
    SELECT * FROM backfilled
    UNION ALL SELECT timelog_id, log_date, minutes, synced_at FROM ${sync_timelogs_window}
    WHERE date_trunc('month', log_date) <> DATE '2026-03-01' OR NOT EXISTS (SELECT 1 FROM backfilled)
)
SELECT date_trunc('month', log_date)::DATE AS month_start, count(*) AS row_count, count(DISTINCT timelog_id) AS distinct_ids,
       coalesce(sum(minutes), 0)::BIGINT AS total_minutes,
       count(*) FILTER (synced_at = TIMESTAMPTZ '2026-10-15 02:30:00+00') AS fresh_rows
FROM final GROUP BY ALL
