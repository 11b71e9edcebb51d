WITH synced AS (SELECT * FROM ${sync_timelogs_window})
SELECT * FROM (WITH timelogs AS (SELECT * FROM synced) SELECT * FROM ${client_month})
