WITH records AS (
    SELECT endpoint, record, count(*) OVER (PARTITION BY endpoint) AS endpoint_records FROM ${landed_records}
), fields AS (
    SELECT endpoint, endpoint_records, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM records
)
SELECT endpoint, field_name, endpoint_records, count(*) AS present_count, count(*) FILTER (kind = 'NULL') AS null_count,
       list_sort(list_distinct(list(
           CASE WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind) WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind <> 'NULL' THEN 'number' END))) AS json_types
FROM fields GROUP BY ALL
