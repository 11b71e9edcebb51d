-- The last name sent for each category and company.
SELECT endpoint, (record ->> 'id')::BIGINT AS id, record ->> 'name' AS name
FROM ${landed_records}
WHERE endpoint IN ('projectcategories', 'companies') AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY page_seq DESC, position DESC) = 1
