SELECT * FROM ${entry_findings}
WHERE is_billable AND minutes > 0 AND category_name IN ('Internal Projects', 'Functional', 'Individual')
