-- Every record on a readable page, as JSON.
SELECT source_table, endpoint, page_seq, request_id, page_no,
       generate_subscripts(records, 1)::BIGINT AS position, unnest(records) AS record
FROM ${landed_pages}
