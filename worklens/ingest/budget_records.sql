-- Every budgets record that names a project, with its amounts in dollars.
WITH raw AS (
    SELECT page_seq, position, record,
           coalesce(nullif((record ->> 'projectId')::BIGINT, 0), nullif((record ->> '$.project.id')::BIGINT, 0)) AS project_id,
           [CASE WHEN json_type(record, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR regexp_full_match(trim(record ->> key), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 THEN try_cast(record ->> key AS DOUBLE) / 100 END
            FOR key IN ['capacity', 'capacityUsed']] AS dollars
    FROM ${landed_records} WHERE source_table = 'entity_pages' AND endpoint = 'budgets'
)
SELECT page_seq, position, project_id, (record ->> 'id')::BIGINT AS budget_id, record ->> 'status' AS budget_status,
       record ->> 'type' AS budget_type, coalesce(record ->> 'startDate', '') AS start_text,
       CASE WHEN budget_type IS DISTINCT FROM 'TIME' THEN dollars[1] END AS budget_capacity,
       CASE WHEN budget_type IS DISTINCT FROM 'TIME' THEN dollars[2] END AS budget_used
FROM raw WHERE project_id IS NOT NULL
