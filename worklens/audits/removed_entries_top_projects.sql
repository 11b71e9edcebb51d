SELECT pull_id, row_number() OVER (PARTITION BY pull_id ORDER BY entries DESC, project_id::VARCHAR NULLS LAST) AS place,
       project_id, entries
FROM (SELECT pull_id, project_id, count(DISTINCT timelog_id) AS entries FROM ${stored_against_pulls} WHERE is_removed GROUP BY ALL)
QUALIFY place <= 10
