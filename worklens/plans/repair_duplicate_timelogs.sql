WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY timelog_id ORDER BY synced_at DESC, updated_at DESC NULLS LAST, minutes DESC NULLS LAST) = 1 AS is_kept
    FROM timelogs
)
SELECT timelog_id, count(*) - 1 AS rows_dropped, coalesce(sum(minutes) FILTER (NOT is_kept), 0)::BIGINT AS minutes_dropped,
       max(synced_at) FILTER (is_kept) AS kept_synced_at, max(updated_at) FILTER (is_kept) AS kept_updated_at,
       max(minutes) FILTER (is_kept) AS kept_minutes
FROM ranked GROUP BY ALL HAVING count(*) > 1
