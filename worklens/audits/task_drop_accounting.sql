SELECT outcome, count(page_seq) AS record_count
FROM (VALUES ('no_id'), ('no_project_id'), ('out_of_scope'), ('duplicate'), ('kept_deleted'), ('kept')) k(outcome)
LEFT JOIN ${task_records} USING (outcome)
GROUP BY outcome
