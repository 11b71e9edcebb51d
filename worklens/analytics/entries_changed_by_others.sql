WITH actions AS (
    SELECT 'logged' AS action, logged_by_user_id AS actor_id, * FROM timelogs WHERE logged_by_user_id <> user_id
    UNION ALL SELECT 'edited', edited_by_user_id, * FROM timelogs WHERE edited_by_user_id <> user_id
)
SELECT action, a.user_id, actor_id, owner.full_name AS user_name, actor.full_name AS actor_name, count(*) AS entries,
       coalesce(sum(minutes), 0) / 60 AS hours, max(log_date) AS last_log_date
FROM actions a LEFT JOIN people owner ON owner.user_id = a.user_id LEFT JOIN people actor ON actor.user_id = a.actor_id
GROUP BY ALL
