SELECT * EXCLUDE (pull_mode, window_start, window_end, synced_at, carries_tag, is_deleted, is_live)
FROM ${timelog_records} WHERE is_live
