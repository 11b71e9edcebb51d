SELECT date_trunc('month', log_date)::DATE AS month_start, count(*) AS row_count, count(DISTINCT timelog_id) AS distinct_ids,
       coalesce(sum(minutes), 0)::BIGINT AS total_minutes, min(log_date) AS first_log_date, max(log_date) AS last_log_date,
       max(synced_at) AS last_synced_at
FROM timelogs GROUP BY ALL
