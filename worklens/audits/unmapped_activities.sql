WITH offered AS (SELECT label FROM ${custom_field_options} WHERE is_activity_field AND label IS NOT NULL),
candidates AS (
    SELECT activity FROM tasks WHERE activity IS NOT NULL UNION SELECT label FROM offered
    EXCEPT SELECT activity FROM activity_groups
)
SELECT activity, activity IN (SELECT label FROM offered) AS is_offered,
       (SELECT count(*) FROM tasks t WHERE t.activity = c.activity) AS task_count
FROM candidates c
