WITH months AS (
    SELECT month, (SELECT max(pull_id) FROM timelog_pages WHERE pull_mode = 'backfill' AND window_start = month) AS pull_id
    FROM (VALUES (DATE '2025-11-01'), (DATE '2025-12-01'), (DATE '2026-03-01'), (DATE '2026-05-01')) k(month)
), pulled AS (
    SELECT month, count(page_seq) AS records, list(timelog_id) FILTER (is_live AND date_trunc('month', log_date) = month) AS ids,
           sum(minutes) FILTER (is_live AND date_trunc('month', log_date) = month) AS minutes
    FROM months LEFT JOIN ${timelog_records} USING (pull_id) GROUP BY month
), stored AS (
    SELECT date_trunc('month', log_date)::DATE AS month, list(timelog_id) AS ids, sum(minutes) AS minutes FROM timelogs GROUP BY ALL
)
SELECT strftime(month, '%Y-%m') AS month_label, if(p.ids IS NULL AND s.ids IS NOT NULL, 'failed', 'success') AS status,
       coalesce(len(s.ids), 0) AS rows_before, records AS rows_pulled, coalesce(len(p.ids), 0) AS rows_written,
       coalesce(len(p.ids), len(s.ids), 0) AS rows_after,
       coalesce(if(p.ids IS NULL, s.minutes, p.minutes), 0)::BIGINT AS minutes_after,
       CASE WHEN p.ids IS NULL THEN 0 ELSE list_unique(list_concat(s.ids, p.ids)) - list_unique(p.ids) END::BIGINT AS removed_entries
FROM pulled p LEFT JOIN stored s USING (month)
