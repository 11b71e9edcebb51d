WITH stored AS (
    SELECT date_trunc('month', log_date)::DATE AS month_start, * FROM timelogs WHERE log_date < DATE '2026-09-01'
), months AS (
    SELECT month_start, count(timelog_id) AS row_count, count(timelog_id) - count(DISTINCT timelog_id) AS surplus_rows,
           count(timelog_id) - count(is_out_of_scope) AS unknown_flag_rows, max(synced_at) AS last_synced_at
    FROM stored FULL JOIN (SELECT make_date(2026, month, 1) AS month_start FROM range(1, 9) r(month)) USING (month_start)
    GROUP BY ALL
), judged AS (
    SELECT *, [reason FOR reason IN [
        CASE WHEN row_count = 0 THEN 'never_loaded' END,
        CASE WHEN last_synced_at AT TIME ZONE 'America/New_York' < month_start + INTERVAL 1 MONTH THEN 'loaded_early' END,
        CASE WHEN unknown_flag_rows > 0 THEN 'unknown_flags' END,
        CASE WHEN surplus_rows > 0 THEN 'repeated_ids' END
    ] IF reason IS NOT NULL] AS reasons
    FROM months
)
SELECT *, len(reasons) > 0 AS needs_backfill FROM judged
