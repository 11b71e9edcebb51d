WITH names AS (
    SELECT if(endpoint = 'companies', 'client', 'category') AS lookup, id, name FROM ${latest_names}
), pointers AS (
    SELECT unnest(['category', 'client']) AS lookup, unnest([category_id, company_id]) AS id FROM ${live_projects}
)
SELECT k.lookup, (SELECT count(*) FROM names WHERE names.lookup = k.lookup) AS lookup_ids,
       count(p.lookup) AS project_records, count(p.id) AS with_reference, count(n.name) AS with_name,
       count(DISTINCT p.id) FILTER (n.name IS NULL) AS unresolved_ids
FROM (VALUES ('category'), ('client')) k(lookup)
LEFT JOIN pointers p ON p.lookup = k.lookup
LEFT JOIN names n ON n.lookup = k.lookup AND n.id = p.id
GROUP BY k.lookup
