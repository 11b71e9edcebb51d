-- The rows that the people stage offers.
WITH raw AS (
    SELECT from_json(record, '{
               "id": "BIGINT", "firstName": "VARCHAR", "lastName": "VARCHAR", "email": "VARCHAR", "title": "VARCHAR",
               "type": "VARCHAR", "isAdmin": "BOOLEAN", "companyId": "BIGINT", "company": {"id": "BIGINT"},
               "deleted": "BOOLEAN", "lastLogin": "VARCHAR", "timezone": "VARCHAR", "createdAt": "VARCHAR",
               "updatedAt": "VARCHAR"}') AS r,
           [CASE WHEN json_type(record, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR regexp_full_match(trim(record ->> key), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 THEN try_cast(record ->> key AS DOUBLE) / 100 END
            FOR key IN ['userCost', 'userRate']] AS dollars,
           [CASE WHEN (record ->> key) >= '1900' THEN try_cast(record ->> key AS TIMESTAMPTZ) END
            FOR key IN ['lastLogin', 'createdAt', 'updatedAt']] AS instants
    FROM ${landed_records}
    WHERE source_table = 'entity_pages' AND endpoint = 'people' AND (record ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record ->> 'id' ORDER BY page_seq DESC, position DESC) = 1
)
SELECT r.id AS user_id, r.firstName AS first_name, r.lastName AS last_name,
       nullif(regexp_replace(concat(r.firstName, ' ', r.lastName), '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g'), '')
           AS full_name,
       r.email AS email, r.title AS title, r.type AS user_type, r.isAdmin AS is_admin,
       coalesce(nullif(r.companyId, 0), nullif(r.company.id, 0)) AS company_id, r.deleted AS is_deleted,
       instants[1] AS last_login, r.timezone AS timezone, dollars[1] AS user_cost, dollars[2] AS user_rate,
       instants[2] AS created_at, instants[3] AS updated_at, TIMESTAMPTZ '2026-10-15 02:30:00+00' AS synced_at
FROM raw
