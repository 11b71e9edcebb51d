WITH pages AS (SELECT * FROM ${landed_pages}),
requests AS (
    SELECT source_table, request_id, count(*) AS attempts, count(*) - count(doc) AS unreadable_attempts,
           max(page_no) - count(DISTINCT page_no) FILTER (doc IS NOT NULL) AS missing_pages,
           last(doc ORDER BY page_no, page_seq) FILTER (doc IS NOT NULL) AS last_page
    FROM pages GROUP BY ALL
), ids AS (
    SELECT source_table, request_id, record ->> 'id' AS id, count(*) AS n, count(DISTINCT page_no) AS pages
    FROM (SELECT source_table, request_id, page_no, unnest(records) AS record FROM pages) GROUP BY ALL
), counts AS (
    SELECT source_table, request_id, sum(n)::BIGINT AS records, count(id) AS ids, count(id) FILTER (pages > 1) AS overlapping
    FROM ids GROUP BY ALL
)
SELECT source_table, request_id, attempts, unreadable_attempts, missing_pages, coalesce(records, 0) AS records,
       coalesce(ids, 0) AS distinct_ids, coalesce(overlapping, 0) AS overlapping_ids,
       (last_page ->> '$.meta.page.count')::BIGINT AS declared_count, declared_count - distinct_ids AS shortfall,
       last_page IS NOT NULL AND missing_pages = 0 AND (last_page ->> '$.meta.page.hasMore') IS DISTINCT FROM 'true'
           AS is_complete
FROM requests LEFT JOIN counts USING (source_table, request_id)
