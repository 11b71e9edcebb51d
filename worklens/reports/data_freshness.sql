WITH per_table AS (
    SELECT [(SELECT max(synced_at) FROM projects), (SELECT max(synced_at) FROM tasks),
            (SELECT max(synced_at) FROM people), (SELECT max(synced_at) FROM timelogs)] AS stamp
), stamps AS (
    SELECT stamp, list_min(stamp) AS oldest, list_max(stamp) AS newest,
           (epoch_us(TIMESTAMPTZ '2026-10-15 02:30:00+00') - epoch_us(oldest)) // 1000000 AS age
    FROM per_table
)
SELECT timezone('America/New_York', oldest) AS last_synced_at_et,
       strftime(timezone('America/New_York', oldest), '%b %d, %Y at %I:%M %p') AS last_updated_label,
       oldest AS last_synced_at_utc, age // 60 AS minutes_since_sync, round(age / 360) / 10 AS hours_since_sync,
       age >= 18 * 3600 AS is_stale, list_count(stamp) AS tables_reporting,
       timezone('America/New_York', newest) AS newest_synced_at_et,
       (epoch_us(newest) - epoch_us(oldest)) // 60000000 AS stage_skew_minutes,
       timezone('America/New_York', stamp[1]) AS projects_synced_at_et,
       timezone('America/New_York', stamp[2]) AS tasks_synced_at_et,
       timezone('America/New_York', stamp[3]) AS people_synced_at_et,
       timezone('America/New_York', stamp[4]) AS timelogs_synced_at_et
FROM stamps
