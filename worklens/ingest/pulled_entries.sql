-- The live entries of every pull, shaped like the timelogs table, with their pull and place.
SELECT * EXCLUDE (carries_tag, is_deleted, is_live) FROM ${timelog_records} WHERE is_live
