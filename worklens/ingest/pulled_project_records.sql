-- Every live projects record as a row of the projects table, with its place in the landing.
WITH names AS (SELECT * FROM ${latest_names})
SELECT p.project_id, p.name, p.description, p.status, p.sub_status, p.category_id, k.name AS category_name,
       p.company_id, c.name AS client_name, p.owner_id, p.is_billable, p.start_date, p.end_date, p.health,
       b.budget_capacity, b.budget_used, b.budget_left, p.tag_ids,
       'https://work.example/app/projects/' || p.project_id || '/tasks/list' AS web_link,
       p.created_at, p.created_by, p.updated_at, p.updated_by, p.completed_at, p.completed_by, p.archived_at,
       TIMESTAMPTZ '2026-10-15 02:30:00+00' AS synced_at, b.budget_type, p.page_seq, p.position
FROM ${live_projects} p
LEFT JOIN names k ON k.endpoint = 'projectcategories' AND k.id = p.category_id
LEFT JOIN names c ON c.endpoint = 'companies' AND c.id = p.company_id
LEFT JOIN ${current_project_budget} b ON b.project_id = p.project_id
