-- The rows that the projects stage offers.
SELECT * EXCLUDE (page_seq, position) FROM ${pulled_project_records}
