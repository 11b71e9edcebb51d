-- Compares the two versions of each table cell by cell, as text.
WITH last_projects AS (
    SELECT * EXCLUDE (page_seq, position) FROM ${pulled_project_records}
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY page_seq DESC, position DESC) = 1
), old_rows AS (
    SELECT DISTINCT 'projects' AS table_name, 'project_id' AS key, project_id AS id, to_json(r) AS cells FROM projects r
    UNION ALL SELECT 'tasks', 'task_id', task_id, to_json(r) FROM tasks r
    UNION ALL SELECT 'people', 'user_id', user_id, to_json(r) FROM people r
), new_rows AS (
    SELECT 'projects' AS table_name, 'project_id' AS key, project_id AS id, to_json(r) AS cells FROM last_projects r
    UNION ALL SELECT 'tasks', 'task_id', task_id, to_json(r) FROM ${pulled_tasks} r
    UNION ALL SELECT 'people', 'user_id', user_id, to_json(r) FROM ${pulled_people} r
), paired AS (
    SELECT table_name, key, o.cells AS old_cells, n.cells AS new_cells,
           unnest(json_keys(coalesce(o.cells, n.cells))) AS column_name
    FROM old_rows o FULL JOIN new_rows n USING (table_name, key, id)
), cells AS (
    SELECT table_name, column_name,
           list_transform([json_extract(old_cells, column_name), json_extract(new_cells, column_name)], lambda cell:
               CASE WHEN cell::VARCHAR <> '[]' AND regexp_matches(cell ->> '$', '[^\p{Z}\x09-\x0D\x{85}]')
                    THEN cell ->> '$' END) AS filled_values,
           filled_values[1] AS before, filled_values[2] AS after,
           column_name = key OR (old_cells IS NOT NULL AND new_cells IS NOT NULL) AS counts
    FROM paired WHERE column_name <> 'synced_at'
)
SELECT table_name, column_name, count(*) FILTER (counts AND before IS NOT DISTINCT FROM after) AS unchanged,
       count(*) FILTER (counts AND before <> after) AS changed,
       count(after) FILTER (counts AND before IS NULL) AS filled,
       count(before) FILTER (counts AND after IS NULL) AS emptied
FROM cells GROUP BY ALL
