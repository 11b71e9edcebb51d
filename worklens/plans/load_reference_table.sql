WITH valid AS (SELECT * FROM ${valid_lookup_rows})
SELECT * EXCLUDE (file_name) FROM valid WHERE file_name = (SELECT max(file_name) FROM valid)
UNION ALL SELECT * FROM activity_groups WHERE NOT EXISTS (SELECT 1 FROM valid)
