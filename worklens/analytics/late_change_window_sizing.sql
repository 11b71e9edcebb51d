WITH lateness AS (
    SELECT greatest(datediff('month', log_date, timezone('America/New_York', greatest(created_at, updated_at))::DATE), 0)
               AS months_late,
           count(*) AS entries, coalesce(sum(minutes), 0) / 60 AS hours
    FROM timelogs WHERE coalesce(created_at, updated_at) IS NOT NULL GROUP BY ALL
)
SELECT *, sum(entries) OVER (ORDER BY months_late) / sum(entries) OVER () AS covered_share,
       (sum(entries) OVER (ORDER BY months_late DESC) - entries)::BIGINT AS missed_entries
FROM lateness
