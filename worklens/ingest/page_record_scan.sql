SELECT source_table, endpoint, page_seq, position, try_cast(record ->> 'id' AS BIGINT) AS record_id,
       row_number() OVER (PARTITION BY source_table, endpoint ORDER BY page_seq, position) AS arrival_no
FROM ${landed_records}
