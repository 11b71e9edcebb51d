WITH keys AS (
    SELECT 'timelogs' AS table_name, timelog_id::VARCHAR AS key, count(*) AS n, count(DISTINCT t) AS versions FROM timelogs t GROUP BY 2
    UNION ALL SELECT 'projects', project_id::VARCHAR, count(*), count(DISTINCT t) FROM projects t GROUP BY 2
    UNION ALL SELECT 'tasks', task_id::VARCHAR, count(*), count(DISTINCT t) FROM tasks t GROUP BY 2
    UNION ALL SELECT 'people', user_id::VARCHAR, count(*), count(DISTINCT t) FROM people t GROUP BY 2
    UNION ALL SELECT 'user_minimums', user_id::VARCHAR, count(*), count(DISTINCT t) FROM user_minimums t GROUP BY 2
    UNION ALL SELECT 'activity_groups', activity, count(*), count(DISTINCT t) FROM activity_groups t GROUP BY 2
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
       count(key) AS distinct_keys, count(key) FILTER (n > 1) AS repeated_keys,
       row_count - null_keys - distinct_keys AS surplus_rows, count(key) FILTER (versions > 1) AS conflicting_keys
FROM (VALUES ('timelogs'), ('projects'), ('tasks'), ('people'), ('user_minimums'), ('activity_groups')) k(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
