SELECT * EXCLUDE (pull_id, pull_mode, window_start, window_end, page_seq, position, synced_at, carries_tag, is_deleted, is_live),
       page_seq
FROM ${timelog_records}
WHERE timelog_id IS NOT NULL AND (is_live OR is_deleted)
QUALIFY row_number() OVER (PARTITION BY timelog_id ORDER BY page_seq DESC, position DESC) = 1 AND is_live
