-- Every landed page; doc is its body if that is one valid JSON object, and records its record list.
WITH pages AS (
    SELECT 'timelog_pages' AS source_table, endpoint, page_seq, request_id, page_no, body FROM timelog_pages
    UNION ALL SELECT 'task_pages', endpoint, page_seq, request_id, page_no, body FROM task_pages
    UNION ALL SELECT 'entity_pages', endpoint, page_seq, request_id, page_no, body FROM entity_pages
    UNION ALL SELECT 'lookup_pages', endpoint, page_seq, request_id, page_no, body FROM lookup_pages
), parsed AS (
    SELECT * EXCLUDE (body),
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc,
           CASE endpoint WHEN 'companies' THEN 'Companies' WHEN 'projectcategories' THEN 'projectCategories' END
               AS other_key
    FROM pages
)
SELECT * EXCLUDE (other_key),
       CASE WHEN json_type(doc, '/' || endpoint) = 'ARRAY' THEN json_extract(doc, '/' || endpoint)::JSON[]
            WHEN json_type(doc, '/' || other_key) = 'ARRAY' THEN json_extract(doc, '/' || other_key)::JSON[]
       END AS records
FROM parsed
