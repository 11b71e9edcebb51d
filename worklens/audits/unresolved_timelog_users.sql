SELECT user_id, count(*) AS entries, round(sum(minutes) / 6) / 10 AS hours, max(log_date) AS last_entry
FROM timelogs ANTI JOIN people USING (user_id) GROUP BY ALL
