SELECT project_id, count(*) OVER (PARTITION BY project_id) AS budget_records, budget_id, budget_status, budget_type,
       budget_capacity, budget_used, budget_capacity - budget_used AS budget_left
FROM ${budget_records}
QUALIFY row_number() OVER (
    PARTITION BY project_id ORDER BY coalesce(budget_status = 'ACTIVE', false) DESC, start_text DESC, page_seq, position) = 1
