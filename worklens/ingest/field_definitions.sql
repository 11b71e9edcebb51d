-- Every customfields record with an id, marking each id's first and the one that defines activities.
WITH raw AS (
    SELECT page_seq, position, (record ->> 'id')::BIGINT AS field_id, record ->> 'name' AS field_name,
           coalesce(lower(regexp_replace(field_name, '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g')) = 'activity', false)
               AS is_named,
           CASE WHEN json_type(record, '$.options') = 'ARRAY' THEN (record -> '$.options')::JSON[]
                WHEN json_type(record, '$.options.choices') = 'ARRAY' THEN (record -> '$.options.choices')::JSON[]
           END AS choices
    FROM ${landed_records} WHERE source_table = 'lookup_pages' AND endpoint = 'customfields' AND field_id IS NOT NULL
)
SELECT field_id, field_name, choices,
       row_number() OVER (PARTITION BY field_id ORDER BY page_seq, position) = 1 AS is_first,
       is_named AND row_number() OVER (PARTITION BY is_named ORDER BY page_seq, position) = 1 AS defines_activity
FROM raw
