SELECT pull_id, count(*) FILTER (is_live AND is_out_of_scope) AS marked,
       count(*) FILTER (is_live AND carries_tag) AS source_count, marked <> source_count AS mismatch
FROM (SELECT DISTINCT pull_id FROM timelog_pages) LEFT JOIN ${timelog_records} USING (pull_id)
GROUP BY pull_id
